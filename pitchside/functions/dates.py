"""Date, season and kick-off expressions.

Seasons run from July to June and are written as two-digit start and end years (``'1920'`` for 2019/20).
They wrap at 2000 (``'9900'`` follows ``'9899'``), so season codes are labels, never sort keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASON_START_MONTH = 7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_code(start_year) -> Column:
    y = _col(start_year).cast("int")
    return F.concat(F.lpad((y % 100).cast("string"), 2, "0"), F.lpad(((y + 1) % 100).cast("string"), 2, "0"))


def season_of_date(d) -> Column:
    """Season code of the season holding date ``d`` (seasons start in July)."""
    d = _col(d)
    start = F.when(F.month(d) >= SEASON_START_MONTH, F.year(d)).otherwise(F.year(d) - 1)
    return season_code(start)


def fixture_date(text) -> Column:
    """A fixture list date: ``yyyy-MM-dd HH:mm:ss`` or ``dd.MM.yyyy``; NULL otherwise."""
    t = _col(text)
    iso = F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))),
    )
    dotted = F.when(t.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(t, "dd.MM.yyyy"))
    return F.coalesce(iso, dotted)


def day_first_date(text) -> Column:
    """A result file date: ``dd/MM/yyyy``, or ``dd/MM/yy`` meaning year ``2000 + yy``; NULL if neither or
    if the day does not exist. Surrounding spaces make the text invalid."""
    t = _col(text)
    long_form = F.when(
        t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
        F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2), F.lit("-"), F.substring(t, 1, 2)),
    )
    short_form = F.when(
        t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$"),
        F.concat(F.lit("20"), F.substring(t, 7, 2), F.lit("-"), F.substring(t, 4, 2), F.lit("-"), F.substring(t, 1, 2)),
    )
    return F.try_to_date(F.coalesce(long_form, short_form), "yyyy-MM-dd")


def next_weekday(d) -> Column:
    """Lower-case English name of the day after ``d``."""
    return F.lower(F.date_format(F.date_add(_col(d), 1), "EEEE"))


def kickoff_time(text) -> Column:
    """``HH:MM`` from fixture page time text ``DD.MM. HH:MM``; NULL for other text such as ``Postp.``."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{2}\.[0-9]{2}\. [0-9]{2}:[0-9]{2}$"), F.substring(t, 8, 5))


def kickoff_date(text, season_start) -> Column:
    """Date of fixture page time text ``DD.MM. HH:MM``: July onward falls in the season's first year,
    earlier months in the second."""
    t = _col(text)
    ok = t.rlike(r"^[0-9]{2}\.[0-9]{2}\. [0-9]{2}:[0-9]{2}$")
    day = F.substring(t, 1, 2)
    month = F.substring(t, 4, 2)
    start = _col(season_start).cast("int")
    year = F.when(month.cast("int") >= SEASON_START_MONTH, start).otherwise(start + 1)
    iso = F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), month, F.lit("-"), day)
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))

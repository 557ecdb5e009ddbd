"""Price expressions.

Venues quote decimal odds (``2.1``: the stake is returned 2.1 times) or fractional odds (``11/10``: 11 won per
10 staked). Net odds are the profit per unit stake: ``d - 1`` or ``n / m``. Anything else (``SUSP``, ``evs``,
a decimal below 1.01, a zero denominator) is unreadable and yields NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?$|^\.[0-9]+$"
FRACTION_PATTERN = r"^[0-9]+/[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_text(c) -> Column:
    """The quoted price with surrounding spaces removed."""
    return F.trim(_col(c))


def is_fraction(c) -> Column:
    t = price_text(c)
    return t.rlike(FRACTION_PATTERN) & (F.substring_index(t, "/", -1).try_cast("double") > 0)


def decimal_value(c) -> Column:
    """Decimal odds as a double when the text is a decimal number of at least 1.01, else NULL."""
    t = price_text(c)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (d >= 1.01), d)


def fraction_value(c) -> Column:
    """``n / m`` for a fraction of whole numbers with ``m > 0``, else NULL."""
    t = price_text(c)
    n = F.substring_index(t, "/", 1).try_cast("double")
    m = F.substring_index(t, "/", -1).try_cast("double")
    return F.when(is_fraction(c), n / m)


def net_odds(c) -> Column:
    """Profit per unit stake of a decimal or fractional price; NULL when unreadable. Not rounded."""
    return F.coalesce(decimal_value(c) - F.lit(1.0), fraction_value(c))


def round_half_away(x, digits: int) -> Column:
    """Round to ``digits`` places, halves away from zero, on the binary value scaled by ``10**digits``."""
    scale = float(10**digits)
    v = _col(x) * F.lit(scale)
    return F.signum(v) * F.floor(F.abs(v) + F.lit(0.5)) / F.lit(scale)

"""Landed result files: bind fields by header, validate, de-duplicate and find the matches to append.

Landed season files arrive as one row per text line (``result_lines``): line 1 of each file is its header and
files disagree on which columns they carry and in what order. Each data line is bound to its own file's header
with an equi-join on ``file_path`` (one header row per file, so the join's small side is the file list; AQE
splits a hot file's lines across tasks), and a field is read by the position of its name in that header.
Nothing is collected: every step is a column expression, a join or an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.dates import day_first_date
from pitchside.functions.form import result_from_goals
from pitchside.operators.history import earliest_per_key, translate_teams
from pitchside.sources.tables import dimension

PATH_PATTERN = r"(?:^|/)landing/results/([^/]+)/([^/]+)/"
# Raw field names of a results file and the column each becomes in the combined table.
UNION_FIELDS = {
    "Div": "div",
    "Date": "date_text",
    "HomeTeam": "home_raw",
    "AwayTeam": "away_raw",
    "FTHG": "fthg",
    "FTAG": "ftag",
    "FTR": "ftr",
    "HS": "hs",
    "AS": "as_shots",
    "B365H": "b365h",
    "BbAv>2.5": "over25",
    "BbAv<2.5": "under25",
}
# Validation checks in the order they are applied; a rejected line carries the first one it fails.
CHECKS = ("field_count", "empty_field", "division", "date", "goals")
MATCH_KEY = ["league", "match_date", "home_team", "away_team"]
INGEST_COLUMNS = ["league", "season", "match_date", "home_team", "away_team", "home_goals", "away_goals", "result"]
INGEST_SCHEMA = (
    "league string, season string, match_date date, home_team string, away_team string, home_goals int, "
    "away_goals int, result string"
)


def field(name: str) -> Column:
    """The data line's field under header ``name``; NULL when the file has no such column."""
    return F.get(F.col("fields"), (F.array_position(F.col("header"), F.lit(name)) - 1).cast("int"))


def bind_fields(lines: DataFrame) -> DataFrame:
    """Data lines (``line_no > 1``) with their split ``fields``, their file's split ``header``, and the league
    and season named by the path."""
    headers = lines.where(F.col("line_no") == 1).select("file_path", F.split("line", ",", -1).alias("header"))
    data = lines.where(F.col("line_no") > 1).select(
        "line_id", "file_path", "line_no", F.split("line", ",", -1).alias("fields")
    )
    return data.join(headers, "file_path", "inner").select(
        "line_id",
        "file_path",
        "line_no",
        F.regexp_extract("file_path", PATH_PATTERN, 1).alias("league"),
        F.regexp_extract("file_path", PATH_PATTERN, 2).alias("season"),
        "fields",
        "header",
    )


def results_union(lines: DataFrame) -> DataFrame:
    """One row per data line whose field count matches its header, with the named raw fields (untrimmed);
    a column absent from a file's header is NULL."""
    bound = bind_fields(lines).where(F.size("fields") == F.size("header"))
    return bound.select(
        "line_id", "league", "season", *[field(raw).alias(col) for raw, col in UNION_FIELDS.items()]
    )


def result_dates(lines: DataFrame) -> DataFrame:
    """Raw ``Date`` field of every data line that has one, with the parsed day-first date."""
    bound = bind_fields(lines).withColumn("date_text", field("Date")).where(F.col("date_text").isNotNull())
    return bound.select("line_id", "date_text", day_first_date("date_text").alias("match_date"))


def _whole(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def check_lines(lines: DataFrame, leagues: DataFrame) -> DataFrame:
    """Bound data lines with ``reason``: the first failed check (see ``CHECKS``), NULL for an accepted line.

    Accepted lines also carry their typed values: ``match_date``, trimmed team names and integer goals.
    """
    codes = dimension(leagues.select("league", "division_code"))
    bound = bind_fields(lines).join(codes, "league", "left")
    div, date_text = field("Div"), field("Date")
    match_date = day_first_date(date_text)
    home_goals, away_goals = _whole(field("FTHG")), _whole(field("FTAG"))
    reason = (
        F.when(F.size("fields") != F.size("header"), "field_count")
        .when(F.exists("fields", lambda x: F.trim(x) == ""), "empty_field")
        .when(~F.coalesce(div == F.col("division_code"), F.lit(False)), "division")
        .when(match_date.isNull(), "date")
        .when(home_goals.isNull() | away_goals.isNull(), "goals")
    )
    return bound.select(
        "line_id",
        "file_path",
        "line_no",
        "league",
        "season",
        reason.alias("reason"),
        match_date.alias("match_date"),
        F.trim(field("HomeTeam")).alias("home_team"),
        F.trim(field("AwayTeam")).alias("away_team"),
        home_goals.alias("home_goals"),
        away_goals.alias("away_goals"),
    )


def quarantine(checked: DataFrame) -> DataFrame:
    """Rejected lines with the first failed check."""
    return checked.where(F.col("reason").isNotNull()).select("line_id", "file_path", "line_no", "reason")


def accepted_lines(checked: DataFrame, aliases: DataFrame) -> DataFrame:
    """Accepted lines with translated team names."""
    ok = checked.where(F.col("reason").isNull()).select(
        "line_id", "league", "season", "match_date", "home_team", "away_team", "home_goals", "away_goals"
    )
    return translate_teams(ok, aliases)


def first_per_match(lines: DataFrame) -> DataFrame:
    """Per match key the accepted line with the smallest ``line_id``, with the result from the goals.

    The winner is a ``min`` over a struct, so it is pre-aggregated per task and exact whatever the order.
    """
    one = earliest_per_key(lines, MATCH_KEY, ["line_id"])
    return one.withColumn("result", result_from_goals("home_goals", "away_goals"))


def accepted_matches(checked: DataFrame, aliases: DataFrame) -> DataFrame:
    """Accepted, translated lines; per match key the smallest ``line_id`` wins."""
    return first_per_match(accepted_lines(checked, aliases))


def stored_match_keys(history: DataFrame, aliases: DataFrame) -> DataFrame:
    """Keys of stored matches after trimming and translating their names, as incoming lines are."""
    keys = history.select(
        "league", "match_date", F.trim("home_team").alias("home_team"), F.trim("away_team").alias("away_team")
    )
    return translate_teams(keys, aliases)


def new_matches(candidates: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Candidates whose match is not stored yet (anti-join on the match key)."""
    return candidates.join(stored_keys, MATCH_KEY, "left_anti").select(*INGEST_COLUMNS)

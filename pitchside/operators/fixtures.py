"""Upcoming fixtures: parse the landed fixture lists, pick a date horizon and stack fixtures onto history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.dates import fixture_date, season_of_date
from pitchside.operators.history import translate_teams

DEFAULT_AS_OF = "2019-07-17"
DEFAULT_DAYS = 15
FIXTURE_KEY = ["league", "match_date", "kickoff", "home_team", "away_team"]


def _date(value) -> F.Column:
    if isinstance(value, (dt.date, str)):
        return F.to_date(F.lit(str(value)))
    return value


def in_horizon(date_col, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> F.Column:
    """Half-open window ``[as_of, as_of + days)``: the first day is kept, the last excluded."""
    start = _date(as_of)
    return (date_col >= start) & (date_col < F.date_add(start, days))


def fixture_horizon(fixture_lists: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Raw fixture rows whose date parses and falls in the horizon; repeated rows each stay."""
    parsed = fixture_lists.select("line_id", fixture_date("fixture_date").alias("match_date"))
    return parsed.where(in_horizon(F.col("match_date"), as_of, days))


def parsed_fixtures(fixture_lists: DataFrame, aliases: DataFrame) -> DataFrame:
    """Fixture rows with a readable date, a home team and a kick-off; names trimmed, then translated."""
    rows = (
        fixture_lists.select(
            "league",
            fixture_date("fixture_date").alias("match_date"),
            "kickoff",
            F.trim("home_team").alias("home_team"),
            F.trim("away_team").alias("away_team"),
        )
        .where(F.col("match_date").isNotNull() & F.col("home_team").isNotNull() & F.col("kickoff").isNotNull())
    )
    return translate_teams(rows, aliases)


def upcoming_fixtures(
    fixture_lists: DataFrame, aliases: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """One row per distinct fixture in the horizon, with the season its date falls in.

    The date filter sits before the alias join and the distinct, so only the horizon's rows are shuffled.
    """
    rows = parsed_fixtures(fixture_lists.where(F.col("home_team").isNotNull()), aliases)
    rows = rows.where(in_horizon(F.col("match_date"), as_of, days))
    return rows.select(*FIXTURE_KEY).distinct().withColumn("season", season_of_date("match_date"))


def match_timeline(clean: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Played history (``played = 1``) stacked with fixtures (``played = 0``), which get a placeholder 0-0 draw."""
    played = clean.select(
        "match_id", "league", "season", "match_date", "kickoff", "home_team", "away_team",
        "home_goals", "away_goals", "result", F.lit(1).alias("played"),
    )
    upcoming = fixtures.select(
        F.lit(None).cast("bigint").alias("match_id"), "league", "season", "match_date", "kickoff",
        "home_team", "away_team", F.lit(0).alias("home_goals"), F.lit(0).alias("away_goals"),
        F.lit("D").alias("result"), F.lit(0).alias("played"),
    )
    return played.unionByName(upcoming)


def active_leagues(leagues: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per league the number of fixtures in the horizon and whether it is processed ('active') or 'skipped'."""
    counts = fixtures.groupBy("league").agg(F.count(F.lit(1)).alias("fixtures"))
    return (
        leagues.select("league")
        .join(counts, "league", "left")
        .select("league", F.coalesce("fixtures", F.lit(0)).cast("bigint").alias("fixtures"))
        .withColumn("status", F.when(F.col("fixtures") > 0, "active").otherwise("skipped"))
    )

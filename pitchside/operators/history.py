"""Cleaning the stored match history.

The store holds re-stored copies of a match (same league, date and teams, a new id and a later ingest time),
goals as text (sometimes null, empty, ``NA`` or padded) and alias spellings of team names. Feature jobs read
one row per match with integer goals and a result derived from the goals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.form import result_from_goals
from pitchside.sources.tables import dimension

MATCH_KEY = ["league", "match_date", "home_team", "away_team"]


def whole_number(c) -> F.Column:
    """Integer value of trimmed text made only of digits, else NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def earliest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep, per ``key``, the row that is smallest by ``order``.

    Written as a ``min`` over a struct led by the order columns, so each map task pre-aggregates its rows and
    only one candidate per key and task crosses the shuffle; the result is exact and independent of row order.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def match_dedupe(history: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One record per match key: the earliest ``ingested_at``, ties by the smallest ``match_id``."""
    key = key or ["league", "season", "match_date", "home_team", "away_team"]
    return earliest_per_key(history, key, ["ingested_at", "match_id"])


def clean_history(history: DataFrame) -> DataFrame:
    """Typed, de-duplicated played matches: rows whose trimmed goals are whole numbers, one per
    (league, match_date, home_team, away_team), the result recomputed from the goals. Names stay as stored."""
    typed = (
        history.select(
            "match_id", "league", "season", "match_date", "kickoff", "home_team", "away_team", "ingested_at",
            whole_number("home_goals").alias("home_goals"),
            whole_number("away_goals").alias("away_goals"),
        )
        .where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    )
    one = earliest_per_key(typed, MATCH_KEY, ["ingested_at", "match_id"])
    return one.withColumn("result", result_from_goals("home_goals", "away_goals")).drop("ingested_at")


def counted_names(history: DataFrame) -> DataFrame:
    """League and team names of the rows that count as played matches (whole-number goals).

    De-duplication keeps one of several records with the same league, date and teams, so it never changes
    which names occur: team numbering can use this filter alone, without the de-duplicating shuffle of the
    whole history.
    """
    ok = whole_number("home_goals").isNotNull() & whole_number("away_goals").isNotNull()
    return history.where(ok).select("league", "home_team", "away_team")


def history_with_stats(history: DataFrame) -> DataFrame:
    """Clean history that also carries the per-side match statistics (shots, shots on target, corners)."""
    stats = ["home_shots", "away_shots", "home_on_target", "away_on_target", "home_corners", "away_corners"]
    typed = (
        history.select(
            "match_id", "league", "season", "match_date", "kickoff", "home_team", "away_team", "ingested_at", *stats,
            whole_number("home_goals").alias("home_goals"),
            whole_number("away_goals").alias("away_goals"),
        )
        .where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    )
    one = earliest_per_key(typed, MATCH_KEY, ["ingested_at", "match_id"])
    return one.withColumn("result", result_from_goals("home_goals", "away_goals")).drop("ingested_at")


def translate_teams(df: DataFrame, aliases: DataFrame, columns=("home_team", "away_team")) -> DataFrame:
    """Replace each team column by the canonical name where (league, name) equals an alias exactly.

    Unknown names and leagues pass through. ``team_aliases`` is a fixed dimension table, so it is broadcast;
    one pass only, as aliases never chain.
    """
    lookup = dimension(aliases.select("league", "alias", "team").dropDuplicates(["league", "alias"]))
    out = df
    for c in columns:
        m = lookup.select(
            F.col("league").alias(f"_l_{c}"), F.col("alias").alias(f"_a_{c}"), F.col("team").alias(f"_t_{c}")
        )
        out = (
            out.join(m, (out["league"] == m[f"_l_{c}"]) & (out[c] == m[f"_a_{c}"]), "left")
            .withColumn(c, F.coalesce(F.col(f"_t_{c}"), F.col(c)))
            .drop(f"_l_{c}", f"_a_{c}", f"_t_{c}")
        )
    return out

"""Result-file jobs: combine landed season files, parse their dates, quarantine bad lines and append new
matches to the match history."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside.operators import history, standings
from pitchside.operators import results as rs
from pitchside.session import run_folder
from pitchside.sources import store as st
from pitchside.sources import tables as t


def results_union(spark: SparkSession, base: str) -> DataFrame:
    return rs.results_union(t.result_lines(spark, base))


def result_dates(spark: SparkSession, base: str) -> DataFrame:
    return rs.result_dates(t.result_lines(spark, base))


def result_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return rs.quarantine(rs.check_lines(t.result_lines(spark, base), t.leagues(spark, base)))


def appended_history(spark: SparkSession, store: str, schema) -> DataFrame:
    """Every match appended so far under ``store`` (all batches)."""
    return st.read_or_empty(spark, f"{store}/history_appends", schema.add("batch", "string"))


def ingested_matches(spark: SparkSession, store: str) -> DataFrame:
    """Every match ingested under ``store`` so far, in the columns that feature jobs read, and its ingest ``batch``.

    An ingested match is never one that the history holds; it gets the latest possible ingest time.
    """
    return appended_history(spark, store, StructType.fromDDL(rs.INGEST_SCHEMA)).select(
        F.xxhash64(*rs.MATCH_KEY).alias("match_id"), "league", "season", "match_date",
        F.lit(None).cast("string").alias("kickoff"), "home_team", "away_team",
        F.col("home_goals").cast("string").alias("home_goals"), F.col("away_goals").cast("string").alias("away_goals"),
        F.lit("9999-12-31 00:00:00").cast("timestamp").alias("ingested_at"), "batch",
    )


def complete_history(spark: SparkSession, base: str, store: str) -> DataFrame:
    """The stored history and every match ingested under ``store`` so far."""
    ingested = ingested_matches(spark, store).drop("batch")
    return t.match_history(spark, base).select(*ingested.columns).unionByName(ingested)


def played_matches(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    """The stored history; with ``ingested``, the folder of a result ingest, also every match appended there."""
    return t.match_history(spark, base) if ingested is None else complete_history(spark, base, ingested)


def ingest_lines(
    spark: SparkSession, lines: DataFrame, leagues: DataFrame, aliases: DataFrame, stored_history: DataFrame,
    store: str, batch: str,
) -> DataFrame:
    """Validate ``lines``, quarantine the rejected ones and append the accepted matches that are neither in
    ``stored_history`` nor appended before, as batch ``batch`` of ``store``. Returns the rows of this batch."""
    # The checked lines feed two writes (quarantine and appends); keep them so the header join runs once.
    checked = rs.check_lines(lines, leagues).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        st.write_batch(rs.quarantine(checked), f"{store}/quarantine", batch)
        candidates = rs.accepted_matches(checked, aliases)
        earlier = appended_history(spark, store, candidates.select(*rs.INGEST_COLUMNS).schema).where(
            F.col("batch") != batch
        )
        stored = rs.stored_match_keys(stored_history, aliases).unionByName(earlier.select(*rs.MATCH_KEY))
        new = rs.new_matches(candidates, stored)
        path = st.write_batch(new, f"{store}/history_appends", batch)
    finally:
        checked.unpersist()
    return spark.read.schema(new.schema).parquet(path)


def results_ingest(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Append the accepted, de-duplicated, translated matches of the landed files that the history lacks.

    Rejected lines go to ``<store>/quarantine``. A rerun over the same store appends nothing.
    """
    store = store or run_folder(spark, "results_ingest")
    return ingest_lines(
        spark, t.result_lines(spark, base), t.leagues(spark, base), t.team_aliases(spark, base),
        t.match_history(spark, base), store, f"run-{uuid.uuid4().hex[:12]}",
    )


def league_table(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Standings per league and season over the stored history and the landed result files, ingested first."""
    store = store or run_folder(spark, "league_table")
    results_ingest(spark, base, store)
    translated = history.translate_teams(complete_history(spark, base, store), t.team_aliases(spark, base))
    return standings.league_table(history.clean_history(translated)).select(
        "league", "season", "team", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_difference",
        "points", "rank",
    )

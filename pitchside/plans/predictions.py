"""Prediction jobs over the per-market prediction log: the wide table, its versioned store and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import predictions as pr
from pitchside.session import run_folder
from pitchside.sources import store as st
from pitchside.sources import tables as t

# Folders of an upsert's own rows and of the whole table, numbered together.
DELTA, WHOLE = "v", "w"
MOST_DELTAS = 16


def prediction_pivot(spark: SparkSession, base: str) -> DataFrame:
    return pr.prediction_pivot(t.prediction_writes(spark, base))


def versions(spark: SparkSession, root: str, kind: str = DELTA) -> dict[int, bool]:
    """The ``<kind><number>`` folders under ``root`` and whether each was committed (has ``_SUCCESS``)."""
    if not st.path_exists(spark, root):
        return {}
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(kind) and name[1:].isdigit():
            found[int(name[1:])] = bool(fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")))
    return found


def stored_predictions(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The stamped wide predictions under ``root``, merged from the last whole table and the deltas since, and the number
    of those deltas."""
    whole = max((n for n, committed in versions(spark, root, WHOLE).items() if committed), default=0)
    deltas = sorted(n for n, committed in versions(spark, root).items() if committed and n > whole)
    paths = [f"{root}/{WHOLE}{whole:06d}"] * bool(whole) + [f"{root}/{DELTA}{n:06d}" for n in deltas]
    return pr.newest(spark.read.parquet(*paths)), len(deltas)


def upsert_writes(spark: SparkSession, writes: DataFrame, root: str) -> DataFrame:
    """Add ``writes`` to the predictions under ``root`` and return them all, stamped.

    An upsert writes a delta with the fixtures it touches and leaves everything stored before alone. After ``MOST_DELTAS``
    of them the merged table is written once as a whole, and readers start from there.
    """
    # An interrupted write leaves a folder without _SUCCESS, whose number is not used again.
    number = max(versions(spark, root), default=0) + 1
    pr.stamped_wide(pr.latest_per_market(writes)).write.mode("errorifexists").parquet(f"{root}/{DELTA}{number:06d}")
    merged, deltas = stored_predictions(spark, root)
    if deltas > MOST_DELTAS:
        # An earlier attempt at this number may have been cut off; nobody reads it before it is committed.
        merged.write.mode("overwrite").parquet(f"{root}/{WHOLE}{number:06d}")
        merged, _ = stored_predictions(spark, root)
    return merged


def prediction_upsert(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The stored wide predictions after applying every logged write; rerunning changes nothing."""
    root = store or f"{run_folder(spark, 'predictions')}/wide"
    return upsert_writes(spark, t.prediction_writes(spark, base), root).select(*pr.WIDE_COLUMNS)


def prediction_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each market's current predictions, ranked, written as one CSV folder per market with the header
    ``date,time,home,away,<market>,league``; labels stay text (``12`` is a label, not a number)."""
    out = out or run_folder(spark, "prediction_export")
    ranked = pr.market_exports(t.prediction_writes(spark, base))
    ranked.write.mode("overwrite").parquet(f"{out}/ranked")
    stored = spark.read.parquet(f"{out}/ranked")
    for m in pr.MARKETS:
        rows = stored.where(F.col("market") == m).orderBy("rank").select(
            F.date_format("match_date", "yyyy-MM-dd").alias("date"),
            F.col("kickoff").alias("time"),
            F.col("home_team").alias("home"),
            F.col("away_team").alias("away"),
            F.col("label").alias(m),
            "league",
        )
        rows.write.mode("overwrite").option("header", True).csv(f"{out}/{m}")
    return stored

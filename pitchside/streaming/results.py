"""Result files ingested as a stream of landed files, in two steps that each read only what is new.

The first stream takes whole files (a file's header travels with its lines): rejected lines go to the quarantine, accepted and
translated ones to a log, each as the folder of its batch id, so a replayed batch rewrites its own folders.

The second stream follows that log and keeps, in Spark's state store, the smallest line id of every match. A match that the
history already holds is in the log from the start, with a line id below all others. Each batch writes the matches
it touches; readers take per match the row with the smallest line id. Reading a line twice changes nothing, and
the view equals a one-shot ingest over all lines whatever the batching. The state holds every match of the history, so it is kept
in Spark's RocksDB store, on disk; the default store would hold it in the executors' memory. A checkpoint that was begun with another
store keeps that one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside.operators import results as rs
from pitchside.operators.history import earliest_per_key
from pitchside.session import setting
from pitchside.sources import store as st

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ACCEPTED, DELTAS = "accepted", "appended_deltas"
HISTORY_BATCH, HISTORY_LINE = "-1", -1


def log_result_lines(
    spark: SparkSession, batch: DataFrame, batch_id: int, root: str, leagues: DataFrame, aliases: DataFrame
) -> None:
    """Check one micro-batch of whole files: rejected lines to the quarantine, accepted ones to the log."""
    checked = rs.check_lines(batch, leagues).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        st.write_batch(rs.quarantine(checked), f"{root}/quarantine", str(batch_id))
        st.write_batch(rs.accepted_lines(checked, aliases), f"{root}/{ACCEPTED}", str(batch_id))
    finally:
        checked.unpersist()


def log_stored_matches(spark: SparkSession, root: str, schema: StructType, history: DataFrame, aliases: DataFrame) -> None:
    """Put the stored history's matches into the log, once."""
    if not st.path_exists(spark, f"{root}/{ACCEPTED}/batch={HISTORY_BATCH}/_SUCCESS"):
        stored = rs.stored_match_keys(history, aliases).distinct().withColumn("line_id", F.lit(HISTORY_LINE))
        columns = [F.col(f.name) if f.name in stored.columns else F.lit(None).alias(f.name) for f in schema]
        typed = stored.select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(columns, schema)])
        st.write_batch(typed, f"{root}/{ACCEPTED}", HISTORY_BATCH)


def first_lines(log: DataFrame) -> DataFrame:
    """The first accepted line of each match of a streamed log; in update mode, only of matches that a batch touches."""
    rest = [c for c in log.columns if c not in rs.MATCH_KEY and c not in ("line_id", "batch")]
    first = log.groupBy(*rs.MATCH_KEY).agg(F.min(F.struct("line_id", *rest)).alias("_first"))
    return first.select(*rs.MATCH_KEY, "_first.*").where(F.col("line_id") > HISTORY_LINE)


def run_results_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    root: str,
    checkpoint: str,
    leagues: DataFrame,
    aliases: DataFrame,
    history: DataFrame,
    files_per_trigger: int = 1,
) -> None:
    """Ingest every result file landed in ``source`` and stop; rerunning with the same ``checkpoint``
    resumes after the last committed batch. ``history`` is read by the first run only."""
    small_leagues, small_aliases = leagues.cache(), aliases.cache()
    accepted = rs.accepted_lines(rs.check_lines(spark.createDataFrame([], schema), small_leagues), small_aliases).schema
    log_stored_matches(spark, root, accepted, history, small_aliases)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    lines = stream.writeStream.foreachBatch(
        lambda df, batch_id: log_result_lines(spark, df, batch_id, root, small_leagues, small_aliases)
    )
    changes = first_lines(spark.readStream.schema(accepted).parquet(f"{root}/{ACCEPTED}")).writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: st.write_batch(df, f"{root}/{DELTAS}", str(batch_id)) and None
    )
    with setting(spark, STATE_STORE, ROCKSDB):
        for name, writer in (("lines", lines), ("matches", changes)):
            writer.option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start().awaitTermination()


def appended_matches(spark: SparkSession, root: str) -> DataFrame:
    """The matches appended so far: per match the row of its smallest line id."""
    found = earliest_per_key(spark.read.parquet(f"{root}/{DELTAS}").drop("batch"), rs.MATCH_KEY, ["line_id"])
    return found.withColumn("result", rs.result_from_goals("home_goals", "away_goals")).select(*rs.INGEST_COLUMNS)

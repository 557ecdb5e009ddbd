"""Quote streams: each venue's current snapshot kept as checkpointed state, and the opportunity tables
re-published after every micro-batch.

The state is a small table: the rows of each venue's current snapshot (the greatest ``(captured_at,
snapshot_id)`` seen so far, an empty-snapshot marker included). Each micro-batch merges its rows into the state
of the previous batch and writes the result as the version of its own batch id, so a replayed batch rewrites
the same version from the same input and never double-applies. A snapshot that arrives late with an older
capture time loses the comparison and changes nothing; rows of the current snapshot that arrive in a later
batch join it. The state never holds more than one snapshot per venue.

Alerts depend on the order in which polls arrived, and files need not land in that order. Polls therefore wait in a second
state until the watermark passes their arrival: the latest arrival seen so far, less the allowed delay. Then they
are replayed in order, on the book that the polls before them left. A poll that lands after the watermark has passed it
still counts for the current book, but its turn is over: its rows are kept aside as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from pitchside.operators import arbitrage, cycles, quotes as qt
from pitchside.sources import store as st
from pitchside.sources.store import latest, latest_before

STATE = "state"
PUBLISHED = "published"
ALERTS = "alerts"
REPLAY = "replay"
LATE = "late"
MAX_DELAY_MINUTES = 60


def merge_snapshots(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of each venue's current snapshot after adding ``batch`` to ``state``."""
    rows = state.unionByName(batch).dropDuplicates(["quote_id"])
    return qt.latest_snapshot_rows(rows)


def replayed_alerts(replayed: DataFrame, polls: DataFrame, rates: DataFrame, threshold: float) -> DataFrame:
    """Alerts of ``polls``, replayed in arrival order after those that left each venue's snapshot in ``replayed``.

    That snapshot is all it takes to decide whether a later poll is newer. Its own alerts were written before.
    """
    combined = replayed.unionByName(polls).dropDuplicates(["quote_id"])
    new_polls = polls.select(F.col("snapshot_id").alias("cycle")).distinct()
    return cycles.alerts(combined, rates, threshold).join(new_polls, "cycle", "left_semi")


def _replay_schema(quotes: StructType) -> StructType:
    """Rows of the replay state: those of replayed polls and of waiting ones, each with the watermark in microseconds."""
    return StructType([*quotes.fields, StructField("waiting", BooleanType()), StructField("watermark", LongType())])


def replay_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, root: str, rates: DataFrame, threshold: float, max_delay_minutes: int
) -> None:
    """Add a micro-batch to the waiting polls, and write the alerts of those whose turn has come.

    All rows of a poll have one arrival time. Polls of equal arrival are replayed together, by their ids.
    """
    arrival = F.coalesce(F.unix_micros("received_at"), F.lit(0))
    state = latest_before(spark, f"{root}/{REPLAY}", batch_id, _replay_schema(batch.schema))
    before = state.agg(F.max("watermark")).first()[0] or 0
    columns = batch.columns
    on_time = batch.where(arrival >= before)
    waiting = state.where("waiting").select(columns).unionByName(on_time).dropDuplicates(["quote_id"])
    newest = waiting.agg(F.max(arrival)).first()[0] or 0
    watermark = max(before, newest - max_delay_minutes * 60_000_000)
    replayed, due = state.where("not waiting").select(columns), waiting.where(arrival < watermark)
    st.write_batch(batch.where(arrival < before), f"{root}/{LATE}", str(batch_id))
    st.write_batch(replayed_alerts(replayed, due, rates, threshold), f"{root}/{ALERTS}", str(batch_id))
    kept = merge_snapshots(replayed, due).withColumn("waiting", F.lit(False))
    kept = kept.unionByName(waiting.where(arrival >= watermark).withColumn("waiting", F.lit(True)))
    st.write_batch(kept.withColumn("watermark", F.lit(watermark).cast("long")), f"{root}/{REPLAY}", str(batch_id))


def apply_quote_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, root: str, rates: DataFrame | None = None,
    alert_threshold: float | None = None, max_delay_minutes: int = MAX_DELAY_MINUTES,
) -> None:
    """One micro-batch: merge into the snapshot state and, with ``rates``, re-publish the opportunity tables
    priced on the new state; with ``alert_threshold`` also write the alerts of the polls whose turn has come. All are
    written as the version of ``batch_id``, so a replayed batch rewrites them."""
    state_root = f"{root}/{STATE}"
    previous = latest_before(spark, state_root, batch_id, batch.schema)
    if rates is not None and alert_threshold is not None:
        replay_batch(spark, batch, batch_id, root, rates, alert_threshold, max_delay_minutes)
    current = merge_snapshots(previous, batch)
    st.write_batch(current, state_root, str(batch_id))
    if rates is not None:
        stored = spark.read.schema(batch.schema).parquet(f"{state_root}/batch={batch_id}")
        book = qt.book_rows(stored.where(F.col("event_name").isNotNull()), rates)
        opps = arbitrage.opportunities(arbitrage.back_back(book), arbitrage.back_lay(book), arbitrage.REPORT_THRESHOLD)
        st.write_batch(opps.select(*arbitrage.OPPORTUNITY_COLUMNS), f"{root}/{PUBLISHED}", str(batch_id))


def run_quote_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    root: str,
    checkpoint: str,
    rates: DataFrame | None = None,
    files_per_trigger: int = 1,
    alert_threshold: float | None = None,
    max_delay_minutes: int = MAX_DELAY_MINUTES,
) -> None:
    """Process every quote file landed in ``source`` (oldest first) and stop; a later call with the same
    ``checkpoint`` resumes after the last committed batch. Alerts are those of a replay in arrival order as long as no poll
    lands after others that arrived over ``max_delay_minutes`` later."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    listed_rates = rates.cache() if rates is not None else None
    query = (
        stream.writeStream.foreachBatch(
            lambda df, bid: apply_quote_batch(spark, df, bid, root, listed_rates, alert_threshold, max_delay_minutes)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_snapshot_rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Rows of each venue's current snapshot (markers excluded) in the latest committed state."""
    return latest(spark, f"{root}/{STATE}", schema).where(F.col("event_name").isNotNull())


def published_opportunities(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return latest(spark, f"{root}/{PUBLISHED}", schema)


def streamed_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert written so far, all batches."""
    return spark.read.parquet(f"{root}/{ALERTS}").drop("batch")


def waiting_alerts(spark: SparkSession, root: str, schema: StructType, rates: DataFrame, threshold: float) -> DataFrame:
    """The alerts of the polls that still wait, if nothing lands before them any more."""
    state = latest(spark, f"{root}/{REPLAY}", _replay_schema(schema))
    rows = lambda condition: state.where(condition).select(schema.fieldNames())
    return replayed_alerts(rows("not waiting"), rows("waiting"), rates, threshold)


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quotes that landed too late for their turn, all batches."""
    return spark.read.parquet(f"{root}/{LATE}").drop("batch")

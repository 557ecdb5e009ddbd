"""Captured venue payloads extracted as they land.

Each micro-batch's payloads are turned into quote rows (see ``plans.feeds.extracted_quotes``) and rejects,
written as the folders of its batch id; a replayed batch rewrites the same folders. An exchange poll is three
payloads that must be extracted together, so the landing side writes a poll's payloads into one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchside.operators import quotes as qt
from pitchside.plans.feeds import QUOTE_COLUMNS, extracted_quotes, poll_rejects
from pitchside.sources import store as st


def apply_payload_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    quotes = extracted_quotes(batch).select(*QUOTE_COLUMNS)
    path = st.write_batch(quotes, f"{root}/quotes", str(batch_id))
    stored = spark.read.schema(quotes.schema).parquet(path)
    st.write_batch(poll_rejects(batch), f"{root}/poll_rejects", str(batch_id))
    st.write_batch(qt.quote_rejects(stored), f"{root}/quote_rejects", str(batch_id))


def run_payload_stream(
    spark: SparkSession, source: str, schema: StructType, root: str, checkpoint: str, files_per_trigger: int = 1
) -> None:
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_payload_batch(spark, df, bid, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def extracted(spark: SparkSession, root: str) -> DataFrame:
    """Every quote extracted so far, all batches."""
    return spark.read.parquet(f"{root}/quotes").select(*QUOTE_COLUMNS)

"""Distributed global ranking.

A ``row_number()`` over a window with no partition key sorts every row in one task. Here Spark's range partitioner
deals the rows out by the whole sort key, each partition is sorted on its own, and a row's rank is its position in
the partition plus the number of rows in all earlier partitions. The sorted rows are checkpointed first, so a lost
task that is re-run finds the same positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import checkpoint_root

# monotonically_increasing_id() holds the partition above these bits and the position in it below.
POSITION_BITS = 33


@dataclass(frozen=True)
class Key:
    """One sort column: ``name`` ascending or descending, nulls first (ascending) or last (descending)."""

    name: str
    descending: bool = False

    def order(self) -> Column:
        c = F.col(self.name)
        return c.desc_nulls_last() if self.descending else c.asc_nulls_first()


def global_rank(df: DataFrame, keys: list[Key], name: str = "rank", buckets: int | None = None, store=None) -> DataFrame:
    """Add ``name`` (BIGINT): the 1-based position of each row in the order given by ``keys``.

    ``store`` (see ``session.stored_steps``) stores the sorted rows in place of a checkpoint, which takes more room.
    """
    spark = df.sparkSession
    order = [k.order() for k in keys]
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    placed = df.repartitionByRange(buckets, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = store(placed) if store else placed.checkpoint(eager=True)
    part = F.shiftright("_place", POSITION_BITS)
    # One row per partition, so this running total is a small task and its result a small broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    position = F.col("_place").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + position + 1)
        .drop("_part", "_place", "_offset")
    )

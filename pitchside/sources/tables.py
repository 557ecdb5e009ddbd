"""Readers for the stored tables.

Every stored table is one Parquet dataset named ``<name>.parquet`` under a base folder. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan of whichever columns a job actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables of fixed size (19 leagues, about two thousand aliases, one row per venue). Only these
# are broadcast by hint, and only while their estimated size stays under BROADCAST_LIMIT_BYTES; every table
# that grows with the data is joined by shuffle or by AQE's measured choice.
FIXED_TABLES = ("leagues", "team_aliases", "commission_rates")
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Stored tables are compressed: sorted in memory, their rows take about fifty times as much.
PART_BYTES = 1024 * 1024


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the stored table ``name`` under ``base``."""
    return spark.read.parquet(table_path(base, name))


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes and the projected columns)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def parts_of(df: DataFrame) -> int:
    """How many partitions to deal ``df`` out over for windows over its rows: one for each ``PART_BYTES`` that it takes on disk, and at least one for each core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, estimated_bytes(df) // PART_BYTES)


def dimension(df: DataFrame) -> DataFrame:
    """Mark a dimension table (see ``FIXED_TABLES``) for a broadcast join when its estimated size is under
    ``BROADCAST_LIMIT_BYTES``; a larger one is joined by shuffle like any other table."""
    if estimated_bytes(df) <= BROADCAST_LIMIT_BYTES:
        return F.broadcast(df)
    return df


def leagues(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "leagues")


def team_aliases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "team_aliases")


def commission_rates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "commission_rates")


def match_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "match_history")


def fixture_lists(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fixture_lists")


def fixture_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fixture_pages")


def result_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "result_lines")


def feed_payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_payloads")


def odds_quotes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "odds_quotes")


def prediction_writes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "prediction_writes")

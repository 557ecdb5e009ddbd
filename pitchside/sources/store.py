"""Folders of stored tables that jobs add to: existence checks and batch-keyed appends.

An append is written to its own ``batch=<id>`` folder under the table. Writing a batch again replaces only that
folder, so a replayed batch (a retried job or a restarted stream) never duplicates rows, and readers of the
table never see a folder that is being rewritten under them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with ``schema``; an empty table when nothing was written there yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_batch(df: DataFrame, table: str, batch: str) -> str:
    """Write ``df`` as batch ``batch`` of ``table``, replacing an earlier write of the same batch."""
    path = f"{table.rstrip('/')}/batch={batch}"
    df.write.mode("overwrite").parquet(path)
    return path


def batches(spark: SparkSession, table: str) -> list[str]:
    """The ids of all completely written batches of ``table``."""
    if not path_exists(spark, table):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return [n[6:] for n in names if n.startswith("batch=") and path_exists(spark, f"{table}/{n}/_SUCCESS")]


def versions(spark: SparkSession, table: str) -> list[int]:
    """The numbers of all completely written batches that have one, in order."""
    return sorted(int(b) for b in batches(spark, table) if b.isdigit())


def latest_before(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    """The committed version of ``root`` with the greatest batch id below ``batch_id`` (empty if none)."""
    earlier = [v for v in versions(spark, root) if v < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch={earlier[-1]}")


def latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return latest_before(spark, root, 1 << 62, schema)

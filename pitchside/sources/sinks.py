"""Writers for the stored tables.

Stored tables are written as new versions: a job never overwrites the folder it is reading. Stores that
are replaced whole (the fixture list) use a static overwrite, so a league that has no rows any more loses its
old ones; partition-wise replacement (``partitionOverwriteMode=dynamic``) would keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.session import run_folder


def replace_fixture_store(spark: SparkSession, fixtures: DataFrame, store: str | None = None) -> DataFrame:
    """Replace the league-partitioned fixture store with ``fixtures`` and return the stored rows."""
    store = store or f"{run_folder(spark, 'fixtures')}/store"
    (
        fixtures.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "league", "match_date")
        .sortWithinPartitions("league", "match_date", "kickoff")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("league")
        .parquet(store)
    )
    stored = spark.read.parquet(store)
    return stored.select(*fixtures.columns)

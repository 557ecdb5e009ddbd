"""Session helpers."""

import os
from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import functions as F

from pitchside.session import SHUFFLE_CLEANUP, brief_shuffles, stored_steps


def shuffle_files(spark) -> int:
    root = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return sum(name.startswith("shuffle_") for d in root for _, _, names in os.walk(d.getPath()) for name in names)


def test_steps_leave_no_shuffle_files(spark, tmp_path):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    with brief_shuffles(spark):
        rows.write.parquet(str(tmp_path / "counts"))
    assert shuffle_files(spark) <= before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 7


def test_only_the_last_steps_keep_their_rows(spark):
    with stored_steps(spark, held=2) as store:
        steps = [store(spark.range(n)) for n in (1, 2, 3)]
        folders = [Path(unquote(urlparse(s.inputFiles()[0]).path)).parent for s in steps]
        assert [f.exists() for f in folders] == [False, True, True]
        assert [s.count() for s in steps[1:]] == [2, 3]
    assert not folders[-1].parent.exists()

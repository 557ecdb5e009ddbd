"""Session settings and the shared work folder.

Jobs that write intermediate or published tables put them under the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster points at shared storage. Only when that setting is
missing and Spark runs in local mode do we create a private folder, so a laptop session still works.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app: str = "pitchside", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC timestamps, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; set one up only for local sessions that lack it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="pitchside-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder, unique to this run, for the tables one job writes. Spark's writers create it."""
    return f"{checkpoint_root(spark)}/pitchside/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """While it lasts, each query's shuffle files are removed as soon as the query ends.

    Otherwise they stay until Spark's driver collects its garbage, so a job of many steps holds the files of all of them at
    once. Meant for steps that store their result, as a DataFrame that is run again must shuffle again.
    """
    return setting(spark, SHUFFLE_CLEANUP, "true")


@contextmanager
def stored_steps(spark: SparkSession, held: int = 1) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores the rows of one step of a job and returns them read back.

    Once a step is stored, its shuffle files are removed, and of all steps only the last ``held`` keep their rows, so a job of
    many steps never holds the files of all of them. When the context ends, no stored rows are left.
    """
    folder, paths = run_folder(spark, "steps"), []

    def remove(path: str) -> None:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)

    def store(rows: DataFrame) -> DataFrame:
        paths.append(f"{folder}/{len(paths)}")
        with brief_shuffles(spark):
            rows.write.parquet(paths[-1])
        if len(paths) > held:
            remove(paths[-held - 1])
        return spark.read.schema(rows.schema).parquet(paths[-1])

    try:
        yield store
    finally:
        if paths:
            remove(folder)

"""Intermediate tables and binary files in the session's shared work folder.

Nothing here uses a machine's own disk: tables go through Spark's writer, files through the file system that the
folder's address names. Tasks give each attempt's file its own name and return it as a row, so that a retried or
duplicated task can never damage or double a file that a committed row refers to.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from pitchside.session import run_folder


class Workspace:
    """Tables that one job writes and rereads, in a folder of its own. Rereading cuts the lineage."""

    def __init__(self, spark, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._tables = 0

    def saved(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        path = f"{self.folder}/table-{self._tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with leading underscores added until ``df`` has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def create(folder: str, suffix: str):
    """Open a new file under ``folder`` for writing: the stream and the file's address."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, local = _locate(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return system.open_output_stream(local, compression=None), path


def open_file(path: str):
    """Open a stored file for random reads."""
    system, local = _locate(path)
    return system.open_input_file(local)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)

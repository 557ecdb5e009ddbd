"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes the documents that the one before it kept, written as a table in between, and returns documents with
the same columns; the last returns the contents of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.llm import contamination, jobs, mixing, near_duplicates, quality, token_files
from pitchside.llm.store import Workspace
from pitchside.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive texts."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_distinct(spark, docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.drop_leaks(spark, docs, read_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target share of words."""
    return mixing.mixed(spark, docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to seekable files and list what they hold."""
    return token_files.read_tokens(token_files.write_tokens(spark, docs, jobs.tokenizer_path()))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; every stage but the last is written before the next one reads it."""
    space = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = space.saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

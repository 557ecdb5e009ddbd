"""The operators applied to the stored tables ``documents``, ``pages``, ``benchmark`` and ``labels`` under ``base``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import (
    contamination,
    main_text,
    mixing,
    near_duplicates,
    quality,
    substring_duplicates,
    text_scores,
    token_files,
    toxicity,
    url_rules,
)
from pitchside.sources.tables import read_table


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_rules.judge_urls(spark, read_table(spark, base, "pages"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    taken = mixing.repetitions(spark, read_table(spark, base, "documents"))
    return taken.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("equal_rows")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one document of each group to keep."""
    groups = near_duplicates.duplicate_groups(spark, read_table(spark, base, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probabilities of every document under models of nine tenths of them."""
    held_out = toxicity.id_remainder("doc_id", 10) == 0
    return text_scores.score_texts(spark, read_table(spark, base, "documents"), held_out)


def token_archive(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document into token files and list their contents as read back."""
    files = token_files.write_tokens(spark, read_table(spark, base, "documents"), tokenizer_path())
    return token_files.read_tokens(files)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document for toxicity, learning from three quarters of the labels."""
    held_out = toxicity.id_remainder("doc_id", 4) == 2
    return toxicity.score_toxicity(
        spark, read_table(spark, base, "documents"), read_table(spark, base, "labels"), held_out
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Repetition measures of every document and whether it is good enough to keep."""
    return quality.judge(read_table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Which benchmark items occur in every document, with a digest of the item list."""
    found = contamination.find_leaks(spark, read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(spark, read_table(spark, base, "pages"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that occur earlier: word counts and a digest of what is left."""
    found = substring_duplicates.remove_copies(spark, read_table(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

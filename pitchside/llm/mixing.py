"""Mix sources to target weights by capped water-filling, then sample whole and fractional repetitions.

Targets are set on one summary row for each source. Documents are then dealt into small groups within their
source, each of which takes its own share, so that a source holding most rows is sampled by many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.store import Workspace, unused_name

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3
GROUP_ROWS = 500
SEED = 7


def water_fill(sizes: np.ndarray, weights: np.ndarray, max_epochs: float = MAX_EPOCHS) -> np.ndarray:
    """Share ``sum(sizes)`` by weight, no source above ``max_epochs`` times its size.

    What a source cannot take is shared again among the others by weight until none is above its cap. If all
    sources are full (``max_epochs`` below 1), what is left over stays unassigned.
    """
    caps = max_epochs * np.asarray(sizes, dtype=float)
    targets = np.zeros(len(caps))
    total, free = float(np.sum(sizes)), np.ones(len(caps), dtype=bool)
    while free.any():
        share = (total - targets[~free].sum()) * weights / weights[free].sum()
        over = free & (share > caps)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = caps[over]
        free &= ~over
    return targets


def _repetitions(group: pd.DataFrame) -> pd.DataFrame:
    """Whole repetitions for every row, and one more for rows picked so that their words add up to the fraction.

    Every row with words is picked with the fraction as its probability, whatever its size. Rows go from large to small
    (by powers of two) and at random within a size class. After each, the chance of all later rows moves so that the
    expected words stay on target; its two possible moves cancel out on average, which keeps every row's probability.
    """
    size = group["size"].to_numpy() * group["equal_rows"].to_numpy()
    rate = group["target"].to_numpy() / np.maximum(group["source_size"].to_numpy(), 1)
    whole = np.floor(rate + 1e-9)
    draw = group["draw"].to_numpy()
    extra = np.zeros(len(size))
    # All rows are of one source and start with one chance.
    chance, left = max(float(rate[0] - whole[0]), 0.0), float(size.sum())
    for i in np.lexsort((group["row_key"], -np.frexp(size.astype(float))[1])):
        if not size[i]:
            continue
        left -= size[i]
        extra[i] = draw[i] < chance
        if left and 0 < chance < 1:
            # No further than to a chance of 0 or 1 on either side.
            move = min(size[i] / left, chance / (1 - chance), (1 - chance) / chance)
            chance = min(max(chance - move * (1 - chance) if extra[i] else chance + move * chance, 0.0), 1.0)
    return group.drop(columns=["part", "draw"]).assign(copies=(whole + extra).astype(np.int64))


def _row_key(seed: int) -> Column:
    """A seeded number for each row, equal for equal rows only (but for one pair in 2**64)."""
    return F.xxhash64(F.lit(seed), F.isnull("doc_id"), "doc_id", F.isnull("source"), "source", "text")


def source_targets(space: Workspace, sized: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """``source, source_size, target, parts`` for each source. The driver sees these summary rows only."""
    totals = sized.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()
    totals = sorted(totals, key=lambda t: (t[0] is None, t[0] or ""))
    targets = water_fill(
        np.array([t[1] for t in totals], dtype=float), np.resize(np.array(weights, dtype=float), len(totals)), max_epochs
    )
    rows = [(t[0], t[1], float(x), -(-t[2] // GROUP_ROWS)) for t, x in zip(totals, targets)]
    return space.saved(
        space.spark.createDataFrame(rows, "source string, source_size long, target double, parts long").coalesce(1)
    )


def repetitions(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix repeats each document: one row for each distinct row of ``doc_id, source, text``.

    Returns ``row_key, doc_id, source, size, source_size, target, equal_rows, copies``. Sources in code-point order,
    null last, get ``weights`` in turn. Sizes are word counts, 0 for a null text. ``copies`` is at most
    ``max_epochs`` rounded up; documents without words get whole repetitions only. Equal rows (``equal_rows`` of
    them) share one decision. The draw depends on the seed and the row alone, so reruns agree.
    """
    space = Workspace(spark, "mixing")
    sized = space.saved(
        docs.select(
            _row_key(seed).alias("row_key"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    targets = source_targets(space, sized, weights, max_epochs).withColumnRenamed("source", "_source")
    grouped = (
        sized.groupBy("row_key", "doc_id", "source", "size")
        .agg(F.count(F.lit(1)).alias("equal_rows"))
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("part", F.pmod("row_key", "parts"))
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("row_key"), 11) / F.lit(2.0**53))
        .drop("_source", "parts")
    )
    schema = "row_key long, doc_id long, source string, size long, equal_rows long, source_size long, target double"
    return space.saved(
        grouped.groupBy("source", "part").applyInPandas(_repetitions, f"{schema}, copies long")
    )


def mixed(spark: SparkSession, docs: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it (see ``repetitions``), columns unchanged."""
    taken = repetitions(spark, docs, seed=seed, **options).where("copies > 0")
    key, copies = unused_name(docs, "mix_key"), unused_name(docs, "mix_copies")
    chosen = taken.select(F.col("row_key").alias(key), F.col("copies").cast("int").alias(copies))
    return (
        docs.withColumn(key, _row_key(seed))
        .join(chosen, key)
        .withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(copies))))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )

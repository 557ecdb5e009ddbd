"""Toxicity scores from non-negative positive-unlabelled learning.

The classifier sees confirmed toxic texts and unlabelled ones, which hold toxic texts too. Its risk estimate takes the
share of toxic texts (the class prior) out of the unlabelled part, and training steps back whenever that part would
turn negative, which would be over-fitting. Inputs are the words of a text and their first letters, so that new
endings of a known stem are recognised; nothing but the text is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import words as w

# The classifier is fitted on at most so many confirmed toxic and unlabelled texts, picked by a hash of their ids.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 2_000, 6_000
PREFIXES = (4, 5, 6, 7)
# Inputs that are more common in toxic texts by this many standard errors, the clearest first.
MIN_DEVIATIONS, MAX_INPUTS = 4.5, 1_000
STEPS, RATE, DECAY = 400, 0.05, 1e-3
THRESHOLD = 0.3


def text_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings in binary texts, and the text number of each."""
    words = w.split(texts, w.NOT_ALPHANUMERIC, lower=True)
    hashes, owners = [words.hash], [words.text]
    for n in PREFIXES:
        longer = np.flatnonzero(words.end - words.start > n)
        start = words.start[longer]
        hashes.append(w.span_hashes(words.byte_sums, start, start + n) + np.uint64(n))
        owners.append(words.text[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights (the bias last) of a logistic classifier that minimise the non-negative risk by Adam steps."""
    ones = lambda x: np.concatenate([x, np.ones((len(x), 1), dtype=x.dtype)], axis=1)
    p, u = ones(positive), ones(unlabelled)
    weights = np.zeros(p.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, STEPS + 1):
        at_p, at_u = p @ weights, u @ weights
        # Logistic losses of calling a text clean: log(1 + exp(score)).
        clean_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        toxic_slope = -prior * ((1 - sigmoid(at_p)) @ p) / len(p)
        clean_slope = sigmoid(at_u) @ u / len(u) - prior * (sigmoid(at_p) @ p) / len(p)
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        slope[:-1] += DECAY * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


class Classifier:
    """Selected inputs, in hash order, with their weights."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        self.hashes, self.weights = hashes, weights
        self.leading = np.zeros(1 << 16, dtype=bool)
        self.leading[hashes >> np.uint64(48)] = True

    def present(self, hashes: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
        """The distinct selected inputs of each text, as ``text * inputs + input``."""
        if not len(self.hashes):
            return np.zeros(0, dtype=np.int64)
        near = np.flatnonzero(self.leading[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[near]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[near]
        return np.unique(owners[near][hit] * len(self.hashes) + at[hit])

    def score(self, texts: pa.Array) -> np.ndarray:
        found = self.present(*text_inputs(texts), len(texts))
        n = max(1, len(self.hashes))
        total = np.bincount(found // n, self.weights[found % n], len(texts)) + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def select_and_fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Classifier:
    """Choose inputs that mark toxic texts and fit their weights. Each text is an array of distinct input hashes."""
    keys, counts = np.unique(np.concatenate([*toxic, np.zeros(0, np.uint64)]), return_counts=True)
    keys, counts = keys[counts >= 3], counts[counts >= 3]
    others = np.concatenate([*unlabelled, np.zeros(0, np.uint64)])
    at = np.minimum(np.searchsorted(keys, others), max(0, len(keys) - 1))
    elsewhere = np.bincount(at[keys[at] == others], minlength=len(keys)) if len(keys) else counts
    share, base = counts / max(1, len(toxic)), (elsewhere + 1) / (len(unlabelled) + 1)
    deviations = (share - base) / np.sqrt(base * (1 - np.minimum(base, 0.999)) / max(1, len(toxic)))
    chosen = np.argsort(-deviations, kind="stable")[:MAX_INPUTS]
    keys = np.sort(keys[chosen[deviations[chosen] >= MIN_DEVIATIONS]])
    prior = min(max(prior, 1e-4), 0.9)
    model = Classifier(keys, np.zeros(len(keys) + 1))
    if not toxic or not unlabelled or not len(keys):
        model.weights[-1] = np.log(prior / (1 - prior)) if toxic else -30.0
        return model

    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(texts), len(keys)), dtype=np.float32)
        found = model.present(np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts]), len(texts))
        out.reshape(-1)[found] = 1
        return out

    model.weights = fit(matrix(toxic), matrix(unlabelled), prior)
    return model


def id_remainder(column: str, divisor: int) -> Column:
    """The checksum of an id written as text, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def _distinct_inputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.slices(batches, "text"):
        hashes, owners = text_inputs(batch.column("text"))
        order = np.argsort(owners, kind="stable")
        cuts = np.searchsorted(owners[order], np.arange(1, batch.num_rows))
        inputs = [np.unique(part).tobytes() for part in np.split(hashes[order], cuts)]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(inputs, pa.binary())], ["toxic", "inputs"])


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``) within the sample bounds.

    The class prior is the share of toxic rows among all given labels. Unlabelled texts are drawn from all documents,
    whatever their label.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    pick = F.xxhash64("doc_id")
    toxic = known.where("toxic = 1").orderBy(pick, "doc_id").limit(TOXIC_SAMPLE).select("doc_id", F.lit(True).alias("toxic"))
    ids = docs.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id")
    sample = toxic.unionByName(ids.limit(UNLABELLED_SAMPLE).select("doc_id", F.lit(False).alias("toxic")))
    # At most the two sample sizes in rows of nine bytes.
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")
    rows = texts.select("toxic", "text").mapInArrow(_distinct_inputs, "toxic boolean, inputs binary").collect()
    groups: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for row in rows:
        groups[row.toxic].append(np.frombuffer(row.inputs, np.uint64))
    return select_and_fit(groups[True], groups[False], float(prior))


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    Neither texts nor labels of ``held_out`` rows (a condition on ``doc_id``) are used in training. Empty and null texts
    get the score of a text without any sign of toxicity; without toxic labels all scores are near 0. Repeated rows
    score alike.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    held_out = F.coalesce(held_out, F.lit(False))
    model = train(docs.where(~held_out), labels.where(~held_out))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            scores = pa.array(model.score(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    scored = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

"""Runs: stretches of text in which the same words come back at a fixed distance, at least four times over.

A run with period ``q`` repeats a word sequence of length ``q``; exactly one rotation of that sequence is smaller than all
others, its Lyndon root. The longest Lyndon word at a position ends where the next smaller suffix begins. For every run,
one of two orders of the words has such a root inside it, and how far the repetition goes to the right and to the left
follows from how long suffixes agree, read from the suffix trees of the words and of their reversal.

Every run of three words within a run occurs three times or more, so the trees are built only for stretches
made of such words. They need about 500 bytes for each word of the longest stretch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm import words as w
from pitchside.llm.suffix_tree import SuffixTree

MIN_WORDS, MIN_REPEATS = 6, 4
RUN = "struct<start: long, length: long, period: long>"


def _root_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each position, from the ranks of the suffixes (the last one is the end)."""
    values, open_at = ranks.tolist(), []
    ends = [0] * (len(values) - 1)
    for i, rank in enumerate(values):
        while open_at and values[open_at[-1]] > rank:
            at = open_at.pop()
            ends[at] = i - at
        open_at.append(i)
    return np.array(ends, dtype=np.int64)


def runs_of(codes: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbers as rows ``start, length, period``, by start and then period."""
    none = np.zeros((0, 3), dtype=np.int64)
    if len(codes) < MIN_WORDS:
        return none
    codes = np.unique(codes, return_inverse=True)[1] + 1
    tree = SuffixTree(codes)
    found = []
    for ranks in (tree.rank, tree.ranks_reversed()):
        period = _root_lengths(ranks)
        at = np.flatnonzero(np.arange(len(codes)) + period < len(codes))
        right = tree.common(at, at + period[at])
        # The first root of a run begins in its first period, so the rest still agrees on two periods.
        kept = right >= (MIN_REPEATS - 2) * period[at]
        found.append(np.stack([at[kept], period[at][kept], right[kept]]))
    at, period, right = np.concatenate(found, axis=1)
    if not len(at):
        return none
    mirrored = SuffixTree(codes[::-1])
    left = np.zeros(len(at), dtype=np.int64)
    inner = at > 0
    left[inner] = mirrored.common(len(codes) - at[inner], len(codes) - at[inner] - period[inner])
    length = left + period + right
    rows = np.stack([at - left, length, period], axis=1)[length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)]
    rows = np.unique(rows, axis=0)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _suspects(words: w.Words) -> list[tuple[int, int]]:
    """Stretches ``first, last`` of words in three-word sequences that their text holds three times or more."""
    whole = np.flatnonzero(words.whole_runs(3))
    # The same words in another text are another sequence.
    keys = w.rolling(words.hash, 3)[whole] ^ w.mixed(words.text[whole].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    often = np.zeros(len(keys), dtype=bool)
    for shift in range(3):
        # Entry i is often if one of the triples of equal neighbours around it is complete.
        same = keys[2:] == keys[:-2]
        often[shift : len(keys) - 2 + shift] |= same
    covered = np.zeros(len(words.start) + 3, dtype=bool)
    for shift in range(3):
        covered[whole[order[often]] + shift] = True
    # Texts are kept apart by where their first words stand.
    breaks = np.zeros(len(covered), dtype=bool)
    breaks[words.first[:-1][words.count > 0]] = True
    opens = covered & (breaks | ~np.concatenate([[False], covered[:-1]]))
    closes = covered & np.concatenate([breaks[1:] | ~covered[1:], [True]])
    spans = zip(np.flatnonzero(opens).tolist(), (np.flatnonzero(closes) + 1).tolist())
    return [(a, b) for a, b in spans if b - a >= MIN_WORDS]


def find_runs(words: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """The runs of a slice of texts, with word numbers that count through the slice, and the text of each."""
    rows = [runs_of(words.hash[a:b]) + np.array([a, 0, 0]) for a, b in _suspects(words)]
    found = np.concatenate([np.zeros((0, 3), dtype=np.int64), *rows])
    return found, np.searchsorted(words.first, found[:, 0], side="right") - 1


def _collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.slices(batches, "text"):
        words = w.split(batch.column("text"))
        runs, text = find_runs(words)
        # A run keeps its first period; the words after that are repetitions.
        change = np.zeros(len(words.start) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change)[:-1] == 0
        start = runs[:, 0] - words.first[text]
        structs = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
        offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), structs)
        columns = [batch.column(i) for i in range(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*columns, lists, w.joined(words, kept)], [*batch.schema.names[:-1], "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with two more columns: ``runs`` (start, length and period of each run, counted in words from 0, by start and
    period) and ``collapsed``, the text with each run cut to its first period and its words joined by single spaces.

    Null, empty and short texts have no runs; a null text collapses to an empty one. Each row is judged by itself, so
    repeated rows get equal results. Existing columns ``runs`` and ``collapsed`` are replaced.
    """
    rest = docs.drop("runs", "collapsed")
    # mapInArrow takes no column names with dots, so columns are numbered on the way; the text to search comes last.
    numbered = rest.toDF(*[f"c{i}" for i in range(len(rest.columns))])
    text = F.col(f"c{[c.lower() for c in rest.columns].index('text')}").cast("binary")
    fields = ", ".join(f"{name} {kind}" for name, kind in numbered.dtypes)
    found = numbered.withColumn("text", text).mapInArrow(_collapsed, f"{fields}, runs array<{RUN}>, collapsed string")
    return found.toDF(*rest.columns, "runs", "collapsed")


def strongest(runs) -> F.Column:
    """Of an array of runs, the one with the most repetitions; ties go to the smallest start, then to the smallest period."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.lit(None).cast(RUN), lambda best, run: F.when(best.isNull() | more(run, best), run).otherwise(best))

"""Repetition coverage: how much of a text lies inside repeated word n-grams and repeated lines.

Documents are judged one by one inside Arrow batches, so the job is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm import words as w

# Largest share of a document's word characters that may lie in repeats of n-grams of this length, the first
# occurrence not counted: the published limits for web text, from five words to ten.
COVERAGE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest share that may lie in lines equal to an earlier line.
LINE_LIMIT = 0.20
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, line_coverage double, "
    + ", ".join(f"coverage_{n} double" for n in COVERAGE_LIMITS)
)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur more than once."""
    order = np.sort(keys)
    again = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(again):
        return np.zeros(len(keys), dtype=bool)
    # A table over the leading 16 bits rules most keys out before the binary search.
    seen = np.zeros(1 << 16, dtype=bool)
    seen[again >> np.uint64(48)] = True
    flags = seen[keys >> np.uint64(48)]
    at = np.flatnonzero(flags)
    near = np.minimum(np.searchsorted(again, keys[at]), len(again) - 1)
    flags[at] = again[near] == keys[at]
    return flags


def _covered(words: w.Words, text_key: np.ndarray, n: int, with_first: bool = False) -> np.ndarray:
    """Flags the words inside a run of ``n`` words that equals an earlier run of the same text.

    ``with_first`` also flags the first of the equal runs.
    """
    covered = np.zeros(len(words.start), dtype=bool)
    at = np.flatnonzero(words.whole_runs(n))
    if len(at):
        keys = w.rolling(words.hash, n)[at] ^ text_key[at]
        repeated = _repeated(keys)
        at, keys = at[repeated], keys[repeated]
        if not with_first:
            at = np.delete(at, np.unique(keys, return_index=True)[1])
        for k in range(n):
            covered[at + k] = True
    return covered


def _line_repeats(words: w.Words, char_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text: the number of lines with a word that equal an earlier line, and the word characters in them."""
    texts = len(words.count)
    if not len(words.start):
        return np.zeros(texts, dtype=np.int64), np.zeros(texts, dtype=np.int64)
    breaks = np.flatnonzero(words.data == 10)
    begin = np.concatenate([words.text_start[:-1], breaks + 1])
    end = np.sort(np.concatenate([words.text_start[1:], breaks]))
    begin.sort()
    first, last = np.searchsorted(words.start, begin), np.searchsorted(words.start, end)
    begin, end, first, last = (x[last > first] for x in (begin, end, first, last))
    text = words.text[first]
    keys = w.span_hashes(words.byte_sums, begin, end) ^ w.mixed(text.astype(np.uint64) + np.uint64(1))
    later = np.ones(len(keys), dtype=bool)
    later[np.unique(keys, return_index=True)[1]] = False
    chars = char_sums[last] - char_sums[first]
    return np.bincount(text[later], minlength=texts), np.bincount(text[later], chars[later], texts).astype(np.int64)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of ``MEASURES`` for each binary text. A null or empty text has zeros throughout."""
    words = w.split(texts)
    points = w.prefix_sums((words.data & 0xC0) != 0x80)
    chars = points[words.end] - points[words.start]
    symbols = w.prefix_sums(SYMBOLS[words.data])
    text_key = w.mixed(words.text.astype(np.uint64) + np.uint64(1))
    total = words.per_text(chars)
    share = lambda part: part / np.maximum(total, 1)
    dup_lines, dup_line_chars = _line_repeats(words, w.prefix_sums(chars))
    out = {
        "n_words": words.count,
        "word_chars": total,
        "n_symbols": symbols[words.text_start[1:]] - symbols[words.text_start[:-1]],
        "n_dup_lines": dup_lines,
        "n_repeat_words": words.per_text(_covered(words, text_key, 3, with_first=True)),
        "line_coverage": share(dup_line_chars),
    }
    for n in COVERAGE_LIMITS:
        out[f"coverage_{n}"] = share(words.per_text(np.where(_covered(words, text_key, n), chars, 0)))
    return out


def verdicts(measured: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``base_failed`` and ``kept`` for measured texts (see ``judge``)."""
    n_words = measured["n_words"]
    failed = (n_words < MIN_WORDS) | (100 * measured["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words)
    within = measured["line_coverage"] <= LINE_LIMIT
    for n, limit in COVERAGE_LIMITS.items():
        within &= measured[f"coverage_{n}"] <= limit
    return failed, ~failed & within


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words, or with over ``MAX_REPEAT_PERCENT`` percent of
    their words in repeated three-word runs. ``kept`` also asks for every coverage to be within its limit. A null
    text has no words, so it fails. Repeated rows are judged alike, each on its own; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            measured = measure(batch.column("text"))
            failed, kept = verdicts(measured)
            columns = {"doc_id": batch.column("doc_id"), **measured, "base_failed": failed, "kept": kept}
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id long, {MEASURES}, base_failed boolean, kept boolean")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, all columns unchanged."""
    return w.keep_rows(docs, "text", lambda texts: verdicts(measure(texts))[1])

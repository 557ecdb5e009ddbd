"""Benchmark decontamination by Wu-Manber search over words.

The test strings are all windows of ten consecutive words of each benchmark item. The search looks at blocks of two
words: a table tells how far the search may move on when a block occurs in no window, or only early in one. Where
it may not move, the block selects a bucket of windows, whose words are then compared directly. All texts of a
batch are searched in step, each with its own cursor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import words as w

WINDOW = 10
# Benchmark text in one broadcast table. Larger benchmarks make several tables, which tasks search one by one.
TABLE_BYTES = 16 << 20
SHIFT_BITS = 20


class Patterns:
    """Windows of ``length`` words with the tables to search for them."""

    def __init__(self, length: int, windows: list[tuple[bytes, ...]], items: list[int]):
        self.length, self.block = length, min(2, length)
        joined = [b" ".join(words) for words in windows]
        hashes = w.split(pa.array(joined, pa.binary()), w.NOT_ALPHANUMERIC).hash.reshape(-1, length)
        blocks = np.stack([self._blocks(row) for row in hashes])
        reach = length - self.block + 1
        # How far the search may move when it stands at the end of a block; blocks that share a slot take the least.
        self.shift = np.full(1 << SHIFT_BITS, reach, dtype=np.uint8)
        for i in range(reach):
            np.minimum.at(self.shift, self._slot(blocks[:, i]), reach - 1 - i)
        order = np.argsort(blocks[:, -1], kind="stable")
        self.suffix = blocks[order, -1]
        self.texts = [joined[i] for i in order]
        self.items = np.array(items, dtype=np.int64)[order]

    def _blocks(self, hashes: np.ndarray) -> np.ndarray:
        return w.rolling(hashes, self.block)

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def find(self, words: w.Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and benchmark item of every occurrence."""
        none = np.zeros(0, dtype=np.int64)
        blocks = self._blocks(words.hash)
        cursor = words.first[:-1] + self.length - self.block
        last = words.first[1:] - self.block
        slots = self._slot(blocks)
        stops = []
        while True:
            going = cursor <= last
            cursor, last = cursor[going], last[going]
            if not len(cursor):
                break
            step = self.shift[slots[cursor]].astype(np.int64)
            stops.append(cursor[step == 0])
            cursor = cursor + np.maximum(step, 1)
        stops = np.concatenate(stops) if stops else none
        low = np.searchsorted(self.suffix, blocks[stops], side="left")
        high = np.searchsorted(self.suffix, blocks[stops], side="right")
        starts, items = [], []
        for k in np.flatnonzero(high > low):
            start = stops[k] + self.block - self.length
            text = b" ".join(
                words.data[words.start[i] : words.end[i]].tobytes().lower() for i in range(start, start + self.length)
            )
            for at in range(low[k], high[k]):
                if self.texts[at] == text:
                    starts.append(start)
                    items.append(self.items[at])
        return (np.array(starts), np.array(items)) if starts else (none, none)


def compile_patterns(items: Iterable[tuple[int, bytes]]) -> list[Patterns]:
    """Search tables for benchmark items: windows of ``WINDOW`` words, or the whole item if it has fewer."""
    by_length: dict[int, tuple[list, list]] = {}
    for item, text in items:
        spaced = text.lower().translate(bytes(32 if gap else i for i, gap in enumerate(w.NOT_ALPHANUMERIC)))
        words = tuple(spaced.split())
        length = min(WINDOW, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            windows, owners = by_length.setdefault(length, ([], []))
            windows.append(words[i : i + length])
            owners.append(item)
    return [Patterns(length, *found) for length, found in sorted(by_length.items())]


def _tables(spark: SparkSession, benchmark: DataFrame) -> list:
    """Broadcast search tables, each over at most about ``TABLE_BYTES`` of benchmark text."""
    tables, held, size = [], [], 0
    rows = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    for row in rows.toLocalIterator():
        held.append((np.iinfo(np.int64).min if row.item_id is None else row.item_id, bytes(row.text)))
        size += len(row.text)
        if size >= TABLE_BYTES:
            tables.append(spark.sparkContext.broadcast(compile_patterns(held)))
            held, size = [], 0
    return [*tables, spark.sparkContext.broadcast(compile_patterns(held))]


def search(texts: pa.Array, tables: list) -> tuple[w.Words, np.ndarray, list[set[int]]]:
    """The words of binary texts, flags for those inside an occurrence, and the items that occur in each text."""
    words = w.split(texts, w.NOT_ALPHANUMERIC, lower=True)
    hit = np.zeros(len(words.start), dtype=bool)
    found: list[set[int]] = [set() for _ in range(len(texts))]
    for table in tables:
        for patterns in table.value:
            starts, items = patterns.find(words)
            for k in range(patterns.length if len(starts) else 0):
                hit[starts + k] = True
            for text, item in zip(np.searchsorted(words.first, starts, side="right") - 1, items):
                found[text].add(int(item))
    return words, hit, found


def drop_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, all columns unchanged."""
    tables = _tables(spark, benchmark)

    def clean(texts: pa.Array) -> np.ndarray:
        words, hit, _ = search(texts, tables)
        return words.per_text(hit) == 0

    return w.keep_rows(docs, "text", clean)


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which benchmark items occur in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_words, n_hit, items, contaminated``: the number of words, of those inside an occurrence, and
    the sorted distinct ``item_id`` found. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. Null texts have no words and an item without words occurs nowhere. Occurrences of items without an
    ``item_id`` count as hits but are not listed. Repeated rows are searched alike.
    """
    tables = _tables(spark, benchmark)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text"):
            words, hit, found = search(batch.column("text"), tables)
            none = np.iinfo(np.int64).min
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(words.count),
                    pa.array(words.per_text(hit)),
                    pa.array([sorted(x - {none}) for x in found], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_words", "n_hit", "items"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(run, "doc_id long, n_words long, n_hit long, items array<long>")
    return found.withColumn("contaminated", F.col("n_hit") > 0)

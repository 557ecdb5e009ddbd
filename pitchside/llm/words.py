"""Vectorised word splitting and rolling hashes over Arrow batches of UTF-8 text.

A slice of texts is handled as one byte array. Prefix sums of a polynomial hash give the hash of any span of
bytes, or of any run of words, with two look-ups, so no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Numpy temporaries take about 60 bytes for each byte of text, so a slice needs about 120 MB.
SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that marks the bytes in the inclusive ``ranges``."""
    marked = np.zeros(256, dtype=bool)
    for first, last in ranges:
        marked[first : last + 1] = True
    return marked


SPACES = byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the binary ``column`` holds about ``limit`` bytes in each (one row at least)."""
    for batch in batches:
        ends = np.cumsum(np.array(pc.fill_null(pc.binary_length(batch.column(column)), 0)))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def keep_rows(docs: DataFrame, column: str, decide: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text ``decide`` (binary texts to flags) wants to keep."""

    # mapInArrow takes no column names with dots, so columns are numbered on the way.
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    at = docs.columns.index(column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, f"c{at}"):
            yield batch.filter(pa.array(decide(batch.column(at).cast(pa.large_binary())), pa.bool_()))

    return numbered.mapInArrow(run, numbered.schema).toDF(*docs.columns)


def powers(n: int, base: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; the longest array made so far is kept."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums with a leading zero, in the type of ``values`` (64-bit for flags and counts)."""
    kind = np.uint64 if values.dtype == np.uint64 else np.int64
    out = np.zeros(len(values) + 1, dtype=kind)
    np.cumsum(values, out=out[1:], dtype=kind)
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``start:end`` of a sequence, from the prefix sums of ``value * base ** position``."""
    return mixed((sums[end] - sums[start]) * powers(len(sums), _INVERSE)[start])


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive entries, by its first position."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    sums = prefix_sums(hashes * powers(len(hashes), BASE))
    first = np.arange(len(hashes) - n + 1)
    return span_hashes(sums, first, first + n)


@dataclass
class Words:
    """The words of a slice of texts. ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray
    byte_sums: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.count)), self.count)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum one value for each word over each text."""
        sums = prefix_sums(values)
        return sums[self.first[1:]] - sums[self.first[:-1]]

    def whole_runs(self, n: int) -> np.ndarray:
        """Flags the positions at which ``n`` consecutive words lie in one text."""
        last = np.repeat(self.first[1:], self.count)
        return np.arange(len(self.start))[: max(0, len(self.start) - n + 1)] + n <= last[: max(0, len(last) - n + 1)]


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all binary ``texts`` in a row, and where each text begins and the last one ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, dtype=np.uint8) if content is not None else np.zeros(0, dtype=np.uint8)
    data = data[offsets[0] : offsets[-1]] if len(offsets) else data[:0]
    return data, offsets - offsets[0] if len(offsets) else np.zeros(1, dtype=np.int64)


def split(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Split binary ``texts`` into words; a null text has none. ``lower`` treats A-Z as a-z in the hashes."""
    data, offsets = joined_bytes(texts)
    inside = ~separators[data]
    before, after = np.zeros(len(data) + 1, dtype=bool), np.zeros(len(data) + 1, dtype=bool)
    before[1:], after[:-1] = inside, inside
    before[offsets], after[offsets] = False, False
    start, end = np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1
    values = _VALUES.copy()
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    sums = prefix_sums(values[data] * powers(len(data), BASE))
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), span_hashes(sums, start, end), sums)


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The texts made of the words that ``kept`` flags, joined by single spaces."""
    chosen = np.flatnonzero(kept)
    text = words.text[chosen]
    follows = np.zeros(len(chosen), dtype=bool)
    follows[1:] = text[1:] == text[:-1]
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    change[words.start[chosen]] += 1
    change[words.end[chosen]] -= 1
    used = np.cumsum(change, dtype=np.int8)[:-1].astype(bool)
    # A word that is not its text's first has a separator before it, which becomes the space.
    spaces = words.start[chosen[follows]] - 1
    used[spaces] = True
    data = words.data.copy()
    data[spaces] = 0x20
    offsets = prefix_sums(used)[words.text_start].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[used]))

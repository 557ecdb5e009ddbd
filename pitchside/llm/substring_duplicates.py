"""Finds passages of twenty words or more that occur earlier in the corpus, by relative Lempel-Ziv parsing.

A text is read as the sequence of its twenty-word windows. Each window belongs to the reference block that its smallest
eight-word hash chooses, so equal windows of any two documents meet in the same block, mostly as part of a longer stretch. A block is
indexed by its windows, and every stretch is factored greedily against it: a factor follows its earliest source for as long
as both continue alike. A window that crosses the end of a factor is looked up for itself, so nothing is lost there.

Stretches that a slice of documents holds several times travel once; the later ones are known to be copies. The number of
blocks grows with the corpus, so a block's size does not. Document rows are told apart by id and a hash of their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm import words as w
from pitchside.llm.store import Workspace, unused_name
from pitchside.sources.tables import estimated_bytes

WINDOW, SEED = 20, 8
SLICE_BYTES, BLOCK_BYTES = 4 << 20, 4 << 20
NO_ID = np.iinfo(np.int64).min
# A stretch of windows: its document, where it starts, its windows, and whether its codes follow (else it is a known copy).
STRETCH = np.dtype([("doc", "<i8"), ("tag", "<i4"), ("start", "<i4"), ("size", "u1"), ("coded", "u1")])


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """Position of the first smallest of every ``span`` consecutive values."""
    at, width = np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        left, right = at[: len(at) - step], at[step:]
        at, width = np.where(values[right] < values[left], right, left), width + step
    return at


def _spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``first[0], first[0] + 1, ...`` of each stretch, one after the other."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def _later(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Flags the stretches for which an equal one (by ``keys``) starts earlier."""
    order = np.lexsort((rows["start"], rows["tag"], rows["doc"], keys))
    new = np.ones(len(order), dtype=bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    leader = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    out = np.zeros(len(order), dtype=bool)
    out[order] = rows[["doc", "tag", "start"]][order] != rows[["doc", "tag", "start"]][leader]
    return out


def _stretches(blocks: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, "text", SLICE_BYTES):
            words = w.split(batch.column("text"))
            at = np.flatnonzero(words.whole_runs(WINDOW))
            if not len(at):
                continue
            codes, seeds = w.rolling(words.hash, WINDOW)[at], w.rolling(words.hash, SEED)
            seed = _smallest(seeds, WINDOW - SEED + 1)[at]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(seed) != 0)]))
            sizes = np.diff(np.append(first, len(at)))
            text = words.text[at[first]]
            rows = np.zeros(len(first), dtype=STRETCH)
            rows["doc"] = np.array(batch.column("doc").fill_null(NO_ID))[text]
            rows["tag"] = np.array(batch.column("tag"))[text]
            rows["start"], rows["size"] = at[first] - words.first[text], sizes
            sums = w.prefix_sums(codes * w.powers(len(codes), w.BASE))
            copies = _later(w.span_hashes(sums, first, first + sizes), rows)
            rows["coded"] = ~copies
            spread = np.where(copies, w.mixed(np.arange(len(first), dtype=np.uint64)), w.mixed(seeds[seed[first]]))
            block = (spread % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            numbers, begins = np.unique(block[order], return_index=True)
            coded = np.where(copies, 0, sizes)[order]
            content = codes[_spread(first[order], coded)].tobytes()
            bounds = np.append(begins, len(order))
            pack = lambda data, offsets: pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(numbers), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
            ).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(numbers),
                    pack(rows[order].tobytes(), bounds * STRETCH.itemsize),
                    pack(content, 8 * w.prefix_sums(coded)[bounds]),
                ],
                ["block", "stretches", "codes"],
            )

    return run


def factors(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Factor the stretches of one block against each other: those parts that occur earlier, as rows of ``STRETCH``."""
    known = rows[rows["coded"] == 0]
    rows = rows[rows["coded"] == 1]
    sizes = rows["size"].astype(np.int64)
    order = np.lexsort((rows["start"], rows["tag"], rows["doc"]))
    codes = codes[_spread((np.cumsum(sizes) - sizes)[order], sizes[order])]
    rows, sizes = rows[order], sizes[order]
    stretch = np.repeat(np.arange(len(rows)), sizes)
    place = rows["start"][stretch] + _spread(np.zeros(len(rows), dtype=np.int64), sizes)
    # The index: equal windows side by side, the earliest first.
    index = np.argsort(codes, kind="stable")
    new = np.ones(len(index), dtype=bool)
    new[1:] = codes[index][1:] != codes[index][:-1]
    source = np.empty(len(index), dtype=np.int64)
    source[index] = index[np.maximum.accumulate(np.where(new, np.arange(len(index)), 0))]
    # Rows that are stored twice hold the same windows at the same places; neither is the earlier one.
    same_doc = (rows["doc"][stretch] == rows["doc"][stretch[source]]) & (rows["tag"][stretch] == rows["tag"][stretch[source]])
    copied = np.flatnonzero(~same_doc | (place != place[source]))
    goes_on = (np.diff(copied) == 1) & (np.diff(stretch[copied]) == 0) & (np.diff(source[copied]) == 1)
    first = np.flatnonzero(np.concatenate([[True], ~goes_on]))[: len(copied)]
    found = rows[stretch[copied[first]]]
    found["start"], found["size"] = place[copied[first]], np.diff(np.append(first, len(copied)))
    return np.concatenate([known, found])


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def done(parts: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        found = factors(*(np.frombuffer(b"".join(p), dtype=t) for p, t in zip(zip(*parts), (STRETCH, np.uint64))))
        columns = [found["doc"], found["tag"], found["start"], found["size"].astype(np.int32) + (WINDOW - 1)]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["doc", "tag", "start", "length"])

    current, parts = None, []
    for batch in batches:
        for block, *part in zip(*(batch.column(c).to_pylist() for c in ("block", "stretches", "codes"))):
            if block != current and parts:
                yield done(parts)
                parts = []
            current = block
            parts.append(part)
    if parts:
        yield done(parts)


def _without_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.slices(batches, "text"):
        words = w.split(batch.column("text"))
        spans = batch.column("spans")
        text = np.repeat(np.arange(batch.num_rows), np.array(spans.value_lengths().fill_null(0)))
        start, length = (np.array(spans.flatten().field(i)) for i in range(2))
        change = np.zeros(len(words.start) + 1, dtype=np.int64)
        np.add.at(change, words.first[text] + start, 1)
        np.add.at(change, words.first[text] + start + length, -1)
        copied = np.cumsum(change)[:-1] > 0
        arrays = [pa.array(words.count), pa.array(words.per_text(copied)), w.joined(words, ~copied)]
        names = batch.schema.names[:-2]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *arrays], [*names, "n_words", "n_removed", "kept_text"])


def remove_copies(spark, docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: the text without words in any twenty-word window that
    starts earlier too, in a document with a smaller ``doc_id`` or further up in the same one.

    Windows are judged on the texts as they come. Null, empty and shorter texts lose nothing; a null text is kept as an empty one.
    A missing ``doc_id`` comes before all others. Rows that repeat an id and its text count as one document and stay
    equal; other rows with the same id are ordered by a hash of their texts. Existing columns with the new names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    doc, tag, spans = (unused_name(docs, f"_{name}") for name in ("doc", "tag", "spans"))
    found_doc, found_tag = (unused_name(docs, f"_found_{name}") for name in ("doc", "tag"))
    keyed = docs.withColumns({doc: F.col("doc_id").cast("long"), tag: F.hash("text")})
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), estimated_bytes(docs.select("doc_id", "text")) // BLOCK_BYTES)
    texts = keyed.select(F.col(doc).alias("doc"), F.col(tag).alias("tag"), F.col("text").cast("binary").alias("text"))
    parts = texts.mapInArrow(_stretches(blocks), "block long, stretches binary, codes binary")
    found = parts.repartition("block").sortWithinPartitions("block").mapInArrow(_parsed, "doc long, tag int, start int, length int")
    copied = Workspace(spark, "substring-duplicates").saved(
        found.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    ).toDF(found_doc, found_tag, spans)
    same = (F.coalesce(doc, F.lit(int(NO_ID))) == F.col(found_doc)) & (F.col(tag) == F.col(found_tag))
    joined = keyed.join(copied, same, "left").select(*docs.columns, F.col("text").cast("binary").alias("_text"), spans)
    # mapInArrow takes no column names with dots, so columns are numbered on the way.
    numbered = joined.toDF(*[f"c{i}" for i in range(len(docs.columns))], "text", "spans")
    fields = ", ".join(f"{name} {kind}" for name, kind in numbered.dtypes[:-2])
    result = numbered.mapInArrow(_without_copies, f"{fields}, n_words long, n_removed long, kept_text string")
    return result.toDF(*docs.columns, "n_words", "n_removed", "kept_text")

"""How well a language model predicts each document, beside the score of plain word frequencies.

The context tree is split into parts by the two nearest preceding bytes. Counts of byte sequences travel to their part as
packed arrays, and so do the sequences to be scored, so no task ever needs the whole tree. The most frequent sequences
and words are scored in place, which spares most of that traffic.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import context_tree as ct
from pitchside.llm import words as w
from pitchside.llm.store import Workspace

# So many sequences or words are held by a task before it passes them on.
HELD_KEYS = 1_500_000
# The most frequent words and byte sequences: lists of fixed length that every scoring task gets.
COMMON_WORDS = 50_000
COMMON_SEQUENCES = 2_000_000
# For so many bytes of training text there is one more task that scores sequences.
TASK_BYTES = 16 << 20
# A task that adds up scores passes them on when it holds this many texts.
HELD_TEXTS = 1_000_000
# What is left of a sequence after this shift names its part of the tree.
PART_SHIFT = np.uint64(8 * (ct.DEPTH + 1 - ct.SPLIT))
MAX_PARTS = 1 << 8 * ct.SPLIT
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def pack(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte: first the lowest byte of each, then the next. Sorted or small ones get short."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def coded_bytes(data: np.ndarray, text_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte sequences of all texts in a slice, each text followed by an end byte, and where each text begins."""
    sizes = np.diff(text_start)
    texts = np.arange(len(sizes))
    gap = ct.DEPTH + 1
    spaced = np.full(len(data) + gap * len(sizes), ct.END, dtype=np.uint8)
    spaced[np.arange(len(data)) + np.repeat(gap * texts + ct.DEPTH, sizes)] = _LOWER[data]
    coded = np.ones(len(spaced), dtype=bool)
    for i in range(ct.DEPTH):
        coded[text_start[:-1] + gap * texts + i] = False
    return ct.sequences(spaced)[coded[ct.DEPTH :]], text_start + np.arange(len(sizes) + 1)


def _tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=int)
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _tallies(slices: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys and their counts, added up over many slices before they are passed on."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for keys in slices:
        held.append(_tally(keys))
        if sum(len(k) for k, _ in held) > HELD_KEYS:
            held = [_tally(*(np.concatenate(x) for x in zip(*held)))]
            if 2 * len(held[0][0]) > HELD_KEYS:
                yield held.pop()
    if held:
        yield _tally(*(np.concatenate(x) for x in zip(*held)))


def _by_part(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[bytes], list[bytes]]:
    """Cut sorted sequences and their values where a new part of the tree begins: the parts, and both packed."""
    parts = keys >> PART_SHIFT
    cuts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])) if len(keys) else np.zeros(0, dtype=int)
    ends = [*cuts[1:], len(keys)]
    packed = [[pack(x[a:b]) for a, b in zip(cuts, ends)] for x in (keys, values)]
    return parts[cuts].astype(np.int32), *packed


def _sequence_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = (coded_bytes(*w.joined_bytes(b.column("text")))[0] for b in w.slices(batches, "text"))
    for keys, counts in _tallies(texts):
        parts, *packed = _by_part(keys, counts)
        columns = [pa.array(parts), *(pa.array(p, pa.binary()) for p in packed)]
        yield pa.RecordBatch.from_arrays(columns, ["part", "keys", "n"])


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, counts in _tallies(w.split(b.column("text"), lower=True).hash for b in w.slices(batches, "text")):
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def _levels(keys: np.ndarray, counts: np.ndarray) -> list[ct.Level]:
    """One part of the tree, from contexts of ``SPLIT`` bytes to the longest."""
    return ct.levels_between(ct.Level(*ct.decisions(keys, counts)), ct.DEPTH, ct.SPLIT)


def _merged_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part from rows in order of parts: all its sequences, and its shortest contexts' nodes."""
    names = ["part", "keys", "n", "nodes", "zeros", "ones", "weighted"]
    part, held = None, []

    def row() -> pa.RecordBatch:
        keys, counts = _tally(*(np.concatenate(x) for x in zip(*held)))
        top = _levels(keys, counts)[0]
        packed = [pack(x) for x in (keys, counts, top.keys, top.zeros, top.ones, top.weighted)]
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([p], pa.binary()) for p in packed)], names)

    for batch in batches:
        for own, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("part", "keys", "n"))):
            if own != part:
                if held:
                    yield row()
                part, held = own, []
            held.append((unpack(keys, np.uint64), unpack(counts)))
            if sum(len(k) for k, _ in held[1:]) > max(HELD_KEYS, len(held[0][0])):
                held = [_tally(*(np.concatenate(x) for x in zip(*held)))]
    if held:
        yield row()


class Tree:
    """The context tree: its parts as a table, and what they share (contexts of up to ``SPLIT`` bytes) in memory."""

    def __init__(self, parts: DataFrame):
        self.parts = parts.select("part", "keys", "n")
        rows = sorted(parts.select("part", "nodes", "zeros", "ones", "weighted").collect())
        columns = [[unpack(r[i], kind) for r in rows] for i, kind in enumerate((np.uint64, np.int64, np.int64, np.float64), 1)]
        keys, zeros, ones, weighted = (np.concatenate(c) if c else np.zeros(0, np.uint64) for c in columns)
        level = ct.Level(keys, zeros, ones)
        # Their own part of the tree has already weighted these nodes.
        level.weighted = weighted
        levels = ct.levels_between(level, ct.SPLIT, 0)
        root = np.ones(len(levels[0].keys))
        self.short, known, left = ct.predictions(levels[:-1], 0 * root, root)
        at = np.searchsorted(levels[-2].keys, ct.parent(keys))
        self.keys, self.known, self.left = keys, known[at], left[at]
        # Every sequence takes the first of the eight decisions at the root.
        self.size = int((levels[0].zeros + levels[0].ones)[:1].sum())

    def reader(self) -> TreeReader:
        return TreeReader(self.short, self.keys, self.known, self.left)


class TreeReader:
    """Turns parts of the tree into prediction tables. Tasks get this without the parts."""

    def __init__(self, short: list, keys: np.ndarray, known: np.ndarray, left: np.ndarray):
        self.short, self.keys, self.known, self.left = short, keys, known, left

    def tables(self, keys: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        levels = _levels(keys, counts)
        at = np.searchsorted(self.keys, levels[0].keys)
        return self.short + ct.predictions(levels, self.known[at], self.left[at])[0]

    def unseen(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Tables for parts that training never met."""
        return self.short + [(np.zeros(0, np.uint64), np.zeros(0, np.float32))] * (ct.DEPTH + 1 - ct.SPLIT)


def common_sequences(tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """About ``COMMON_SEQUENCES`` frequent sequences, sorted, and their natural log probabilities.

    Every part gives its most frequent ones, as many as its share of the training text allows.
    """
    reader, size, wanted = tree.reader(), tree.size, COMMON_SEQUENCES

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(*(batch.column(c).to_pylist() for c in ("keys", "n"))):
                keys, counts = unpack(keys, np.uint64), unpack(counts)
                quota = -(-wanted * int(counts.sum()) // size)
                chosen = keys[np.sort(np.argsort(-counts, kind="stable")[:quota])]
                logs = ct.code_lengths(chosen, reader.tables(keys, counts)).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([pack(x)], pa.binary()) for x in (chosen, logs)], ["keys", "logs"])

    rows = [(unpack(r[0], np.uint64), unpack(r[1], np.float32)) for r in tree.parts.mapInArrow(run, "keys binary, logs binary").collect()]
    if not rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    keys, logs = (np.concatenate(x) for x in zip(*rows))
    order = np.argsort(keys)
    return keys[order], logs[order]


def _found(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in the sorted ``table``, and whether it does."""
    if not len(table):
        return np.zeros(len(keys), dtype=int), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _slice_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the packed sums of each slice, from rows in order of slices: one row for each text."""
    slice_, total = None, np.zeros(0)

    def rows() -> pa.RecordBatch:
        columns = [np.full(len(total), slice_), np.arange(len(total), dtype=np.int32), total]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slice", "place", "rest"])

    for batch in batches:
        for own, sums in zip(*(c.to_pylist() for c in batch.columns)):
            sums = unpack(sums, np.float64)
            if own == slice_:
                total = total + sums
                continue
            if slice_ is not None:
                yield rows()
            slice_, total = own, sums
    if slice_ is not None:
        yield rows()


def score_sequences(tree: Tree, asked: DataFrame) -> DataFrame:
    """``slice, place, rest``: the log probabilities of the sequences in ``asked``, added up for each text.

    ``asked`` has ``part, slice, texts, keys, owners``. Each part of the tree meets the sequences that ask for it in one
    task, which reads them one packed row after the other.
    """
    reader = tree.reader()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64), np.zeros(0)
        part, tables, (seen, logs) = None, reader.unseen(), none
        sums: dict[int, np.ndarray] = {}

        def rows() -> pa.RecordBatch:
            packed = [pack(total) for total in sums.values()]
            return pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int64()), pa.array(packed, pa.binary())], ["slice", "sums"])

        for batch in batches:
            for own, slice_, texts, keys, values in zip(*(c.to_pylist() for c in batch.columns)):
                keys, values = unpack(keys, np.uint64), unpack(values)
                if slice_ is None:
                    part, tables = own, reader.tables(keys, values)
                    seen, logs = keys, ct.code_lengths(keys, tables)
                    continue
                if own != part:
                    part, tables, (seen, logs) = own, reader.unseen(), none
                if slice_ not in sums:
                    if sum(map(len, sums.values())) > HELD_TEXTS:
                        yield rows()
                        sums.clear()
                    sums[slice_] = np.zeros(texts)
                # Most sequences occurred in training, often many times.
                at, hit = _found(keys, seen)
                sums[slice_] += np.bincount(values[hit], logs[at[hit]], texts)
                sums[slice_] += np.bincount(values[~hit], ct.code_lengths(keys[~hit], tables), texts)
        if sums:
            yield rows()

    stored = tree.parts.select("part", F.lit(None).cast("long").alias("slice"), F.lit(0).alias("texts"), "keys", F.col("n").alias("owners"))
    tasks = min(max(tree.size // TASK_BYTES, asked.sparkSession.sparkContext.defaultParallelism), MAX_PARTS)
    return (
        stored.unionByName(asked)
        .repartition(tasks, "part")
        .sortWithinPartitions("part", F.asc_nulls_first("slice"))
        .mapInArrow(run, "slice long, sums binary")
        .repartition(tasks, "slice")
        .sortWithinPartitions("slice")
        .mapInArrow(_slice_sums, "slice long, place int, rest double")
    )


def score_texts(spark: SparkSession, docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) with models of the rows that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``. Texts are lower-cased
    (A-Z); tokens are words and one end. ``base_score`` adds up the smoothed log10 frequencies of the tokens, ``score`` is
    the log10 probability of the text's bytes and its end under the context tree, and ``bits_per_byte`` the code length
    that follows from it. Null texts count as empty. Repeated rows score alike. Without any training row every byte is as
    likely as any other.
    """
    space = Workspace(spark, "text-scores")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    training = texts.where("not held_out").select("text")
    # The tables grow with the input, and so does the number of tasks that share the tree.
    tasks = min(max(texts.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism), MAX_PARTS)
    tree = Tree(
        space.saved(
            training.mapInArrow(_sequence_counts, "part int, keys binary, n binary")
            .repartition(tasks, "part")
            .sortWithinPartitions("part")
            .mapInArrow(_merged_parts, "part int, keys binary, n binary, nodes binary, zeros binary, ones binary, weighted binary")
        )
    )
    often, often_logs = common_sequences(tree)
    words = space.saved(training.mapInArrow(_word_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_texts = training.count()
    train_tokens, vocabulary = n_words + n_texts, distinct + (n_texts > 0)
    top = words.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).toPandas().assign(key=lambda t: t["key"].to_numpy().view(np.uint64))
    top = top.sort_values("key")
    common, common_logs = top["key"].to_numpy(), np.log10(top["n"].to_numpy() + 0.1)
    end_log, scale = float(np.log10(n_texts + 0.1)), float(np.log10(train_tokens + 0.1 * (vocabulary + 1)))
    schema = pa.schema(
        [("slice", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("bytes", pa.int64())]
        + [("n_tokens", pa.int64()), ("known", pa.int64()), ("word_score", pa.float64()), ("log", pa.float64())]
        + [("rare", pa.list_(pa.int64())), ("part", pa.int32()), ("texts", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary())]
    )

    def table(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what common words and sequences give, and packed rows of all other sequences."""
        slice_, place, held = random.SystemRandom().getrandbits(63), 0, []

        def asked() -> pa.RecordBatch:
            keys, owners = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(keys, kind="stable")
            parts, keys, owners = _by_part(keys[order], owners[order])
            return table(slice=np.full(len(parts), slice_), part=parts, texts=np.full(len(parts), place), keys=keys, owners=owners)

        for batch in w.slices(batches, "text"):
            words = w.split(batch.column("text"), lower=True)
            packed, start = coded_bytes(words.data, words.text_start)
            order = np.argsort(packed)
            packed, owner = packed[order], np.repeat(np.arange(batch.num_rows), np.diff(start))[order]
            at, hit = _found(packed, often)
            log = np.bincount(owner[hit], often_logs[at[hit]], batch.num_rows)
            held.append((packed[~hit], owner[~hit] + place))
            at, hit = _found(words.hash, common)
            known = words.per_text(hit)
            rare = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(words.count - known)]).astype(np.int32)),
                pa.array(words.hash[~hit].view(np.int64)),
            )
            yield table(
                slice=np.full(batch.num_rows, slice_),
                place=np.arange(place, place + batch.num_rows),
                doc_id=batch.column("doc_id"),
                held_out=batch.column("held_out"),
                bytes=np.diff(start),
                n_tokens=words.count + 1,
                known=known,
                word_score=np.bincount(words.text[hit], common_logs[at[hit]], batch.num_rows),
                log=log,
                rare=rare,
            )
            place += batch.num_rows
            if sum(len(k) for k, _ in held) > HELD_KEYS:
                yield asked()
                slice_, place, held = random.SystemRandom().getrandbits(63), 0, []
        if held:
            yield asked()

    # Slices have random names, so what follows must read the stored rows and never make them anew.
    stored = space.saved(
        texts.mapInArrow(
            run,
            "slice long, place int, doc_id long, held_out boolean, bytes long, n_tokens long, known long, word_score double, "
            "log double, rare array<long>, part int, texts int, keys binary, owners binary",
        )
    )
    scored = stored.where("part is null").drop("part", "texts", "keys", "owners")
    asked = stored.where("part is not null").select("part", "slice", "texts", "keys", "owners")
    rare = (
        scored.select("slice", "place", F.explode("rare").alias("key"))
        .join(words, "key", "left")
        .select(
            "slice",
            "place",
            F.col("n").isNotNull().cast("long").alias("rare_known"),
            F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1)).alias("rare_score"),
            F.lit(0.0).alias("rest"),
        )
    )
    sequences = score_sequences(tree, asked).select(
        "slice", "place", F.lit(0).cast("long").alias("rare_known"), F.lit(0.0).alias("rare_score"), "rest"
    )
    sums = rare.unionByName(sequences).groupBy("slice", "place").agg(*(F.sum(c).alias(c) for c in ("rare_known", "rare_score", "rest")))
    natural = F.col("log") + F.coalesce("rest", F.lit(0.0))
    return (
        scored.drop("rare")
        .join(sums, ["slice", "place"], "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("word_score") + F.coalesce("rare_score", F.lit(0.0)) + end_log - F.col("n_tokens") * scale).alias("base_score"),
            (natural / float(np.log(10))).alias("score"),
            (-natural / float(np.log(2)) / F.col("bytes")).alias("bits_per_byte"),
        )
    )

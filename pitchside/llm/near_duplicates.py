"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures.

Each distinct set of word shingles gets a signature of ``SLOTS`` numbers of ``BITS`` bits. The signature is cut
into chunks of ``CHUNK`` slots. Two signatures that differ in at most ``2 * SLOTS / CHUNK - 1`` slots must, by the
pigeonhole principle, have a chunk with at most one differing slot; leaving out each slot of a chunk in turn lists
every such chunk error, so all those pairs share a key. At a similarity of 0.75 a pair shares a key with
probability 0.999998. Pairs are then confirmed on their full shingle sets.

No bucket is expanded into its pairs. First, each member is compared with the smallest member of its bucket, which
joins nearly all groups. Then only buckets that still hold several components are searched, in blocks of bounded
size, and a block returns just the links that join two components: fewer than it has members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import words as w
from pitchside.llm.components import components
from pitchside.llm.store import Workspace, unused_name

SHINGLE = 5
SIMILAR_PERCENT = 75
SLOTS, CHUNK, BITS = 40, 4, 16
# Signatures that differ in more slots than this are not compared in full. A pair at a similarity of 0.75 differs
# in 10 slots on average and in over 26 with a probability below 1e-7.
MAX_DISTANCE = 26
BLOCK = 512
_MULTIPLIERS = np.random.default_rng(75).integers(1, 1 << 63, SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each binary text.

    Words are split at ASCII white space with A-Z lower-cased. A text of fewer than ``SHINGLE`` words has its whole
    word sequence as one shingle; a null text or one without words has an empty set.
    """
    words = w.split(texts, lower=True)
    full = w.rolling(words.hash, SHINGLE)
    sets = []
    for first, last in zip(words.first[:-1], words.first[1:]):
        if last - first >= SHINGLE:
            sets.append(np.unique(full[first : last - SHINGLE + 1]))
        else:
            # Shorter sequences are salted with their length, so they never equal a full shingle.
            n = int(last - first)
            sets.append(w.mixed(w.rolling(words.hash[first:last], n) + np.uint64(n)) if n else full[:0])
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The b-bit MinHash signature of a set of hashes, as ``SLOTS`` 16-bit numbers."""
    least = np.full(SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[i : i + 1024, None] * _MULTIPLIERS).min(axis=0), out=least)
    return (w.mixed(least) & np.uint64((1 << BITS) - 1)).astype(np.uint16)


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() if len(a) else None for a in arrays], pa.binary())


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        # Two independent sums over the set identify it: equal for equal sets, whatever the order of the text.
        marks = [np.array([w.mixed(s).sum(), w.mixed(~s).sum()]) if len(s) else s for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array([len(s) for s in sets], pa.int64()),
                _binary(marks),
                _binary([signature(s) if len(s) else s for s in sets]),
            ],
            ["doc_id", "text_key", "n_shingles", "set_key", "signature"],
        )


def _index_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk and left-out slot: the chunk's other slots and which slot was left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        slots = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SLOTS)
        keys = []
        for out in range(SLOTS):
            rest = [i for i in range(out - out % CHUNK, out - out % CHUNK + CHUNK) if i != out]
            key = np.full(len(slots), out, dtype=np.uint64)
            for i in rest:
                key = (key << np.uint64(BITS)) | slots[:, i]
            keys.append(key)
        nodes = np.tile(np.asarray(batch.column("node")), SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(nodes)], ["key", "node"])


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    if 100 * min(len(a), len(b)) < SIMILAR_PERCENT * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= SIMILAR_PERCENT * (len(both) - shared)


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("set_a"), batch.column("set_b"))
        same = [_similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)) for a, b in pairs]
        yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))


def _runs(batches: Iterable[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Gather consecutive rows with equal ``by`` columns, also across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([np.asarray(batch.column(c)) for c in by], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), batch.num_rows]
        for first, end in zip(cuts[:-1], cuts[1:]):
            key = tuple(keys[first])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, end - first))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _joining_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of a bucket: confirmed links that join two components, nearest signatures first."""
    for block in _runs(batches, ["key", "low", "high"]):
        labels, group = np.unique(np.asarray(block["label"]), return_inverse=True)
        if len(labels) < 2:
            continue
        # Rows of the largest component come last and are never compared with each other.
        inner = group == np.bincount(group).argmax()
        order = np.argsort(inner, kind="stable")
        block, group = block.take(pa.array(order)), group[order]
        nodes, part = np.asarray(block["node"]), np.asarray(block["part"])
        low, high = block["low"][0].as_py(), block["high"][0].as_py()
        slots = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint16).reshape(-1, SLOTS)
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
        left_out = int(np.uint64(block["key"][0].as_py() & ((1 << 64) - 1)) >> np.uint64(BITS * (CHUNK - 1)))
        root = list(range(len(labels)))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        found_a, found_b = [], []
        near: list[np.ndarray] = []
        for i in range(int((~inner).sum())):
            differ = slots[i] != slots[i + 1 :]
            distance = differ.sum(axis=1)
            ok = (distance <= MAX_DISTANCE) & (group[i] != group[i + 1 :])
            if low != high:
                ok &= part[i] != part[i + 1 :]
            at = np.flatnonzero(ok)
            if len(at):
                # A pair that shares several keys is compared under the first of them only.
                wrong = differ[at].reshape(len(at), -1, CHUNK)
                errors = wrong.sum(axis=2)
                chunk = (errors <= 1).argmax(axis=1)
                slot = chunk * CHUNK + wrong[np.arange(len(at)), chunk].argmax(axis=1)
                at = at[slot == left_out]
                near.append(np.stack([distance[at], np.full(len(at), i), at + i + 1], axis=1))
        pairs = np.concatenate(near) if near else np.zeros((0, 3), dtype=np.int64)
        for _, i, j in pairs[np.argsort(pairs[:, 0], kind="stable")]:
            a, b = find(group[i]), find(group[j])
            if a != b and _similar(sets[i], sets[j]):
                root[a] = b
                found_a.append(nodes[i])
                found_b.append(nodes[j])
        if found_a:
            yield pa.RecordBatch.from_arrays([pa.array(found_a, pa.int64()), pa.array(found_b, pa.int64())], ["a", "b"])


def _set_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.slices(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch.column("node"), _binary(shingle_sets(batch.column("text")))], ["node", "shingles"])


def duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their sets of five-word shingles have a Jaccard similarity of at least 0.75;
    ``component_id`` is the smallest ``doc_id`` that links can reach and ``kept`` marks that document. Documents
    without words are linked with nothing. Rows without a ``doc_id`` cannot be named as a group: their component is
    null, and ``kept`` is false if their text repeats one that has an id. Repeated rows get equal answers; ``text_key`` is
    a hash of the text that tells rows with a repeated id apart.
    """
    space = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, text_key long, n_shingles long, set_key binary, signature binary"
    sketches = space.saved(texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(_sketches, schema))
    # Exact copies, however many, become one node: the smallest id that has the set.
    classes = space.saved(
        sketches.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
    )
    nodes = classes.select("node", "signature")
    entries = nodes.mapInArrow(_index_keys, "key long, node long")
    buckets = space.saved(
        entries.groupBy("key").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("size")).where("size > 1")
    )
    members = space.saved(entries.join(buckets, "key"))

    involved = members.select("node").distinct()
    sources = classes.select("node", "set_key").join(involved, "node", "left_semi")
    # A repeated id may carry several texts, so the text is also matched by its set.
    wanted = (
        sketches.select("doc_id", "set_key", "text_key")
        .join(sources.withColumnRenamed("node", "doc_id"), ["doc_id", "set_key"])
        .groupBy("doc_id", "set_key")
        .agg(F.min("text_key").alias("text_key"))
        .select("doc_id", "text_key")
    )
    sets = space.saved(
        texts.join(wanted.withColumnRenamed("doc_id", "_id"), (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("text_key")), "left_semi")
        .withColumnRenamed("doc_id", "node")
        .mapInArrow(_set_rows, "node long, shingles binary")
        .where("shingles is not null")
    )
    signed = nodes.join(involved, "node", "left_semi")

    stars = members.where("leader <> node").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    first = space.saved(
        stars.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        .select("a", "b", "set_a", "set_b")
        .mapInArrow(_confirmed, "a long, b long")
    )
    labels = components(space, first)

    labelled = members.where("size > 2").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    labelled = space.saved(labelled.select("key", "node", "size", "label"))
    # A bucket's largest component is searched for links to the rest, never within itself.
    largest = F.max(F.struct("n", "label"))
    open_buckets = (
        labelled.groupBy("key", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key")
        .agg(largest.alias("inner"), (F.sum("n") - largest["n"]).alias("others"))
        .where("others > 0")
        .select(
            "key",
            F.col("inner.label").alias("inner_label"),
            F.ceil(F.col("others") / BLOCK).cast("int").alias("outer_blocks"),
            F.ceil(F.col("inner.n") / BLOCK).cast("int").alias("inner_blocks"),
        )
    )
    inner, outer_blocks, inner_blocks = F.col("label") == F.col("inner_label"), F.col("outer_blocks"), F.col("inner_blocks")
    spread = (
        labelled.join(space.saved(open_buckets), "key")
        .withColumn(
            "part",
            F.when(inner, outer_blocks + F.pmod(F.xxhash64("node"), inner_blocks))
            .otherwise(F.pmod(F.xxhash64("node"), outer_blocks))
            .cast("int"),
        )
        .withColumn("last", F.when(inner, outer_blocks - 1).otherwise(outer_blocks + inner_blocks - 1))
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
        .select("key", "node", "label", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    second = (
        spread.join(signed, "node")
        .join(sets, "node")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high", "node")
        .select("key", "low", "high", "part", "node", "label", "signature", "shingles")
        .mapInArrow(_joining_links, "a long, b long")
    )
    groups = components(space, first.unionByName(second))

    named = space.saved(
        classes.select("set_key", "node")
        .join(groups, "node", "left")
        .select("set_key", F.coalesce("label", "node").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.select("doc_id", "text_key", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select(
            "doc_id",
            "text_key",
            "n_shingles",
            component.alias("component_id"),
            F.when(F.col("doc_id").isNull(), F.col("component").isNull())
            .otherwise(F.col("doc_id") == component)
            .alias("kept"),
        )
    )


def keep_distinct(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with one document left of each group of near-duplicates.

    Of rows equal in ``doc_id`` and ``text`` one stays. Rows without a ``doc_id`` stay unless their text repeats a
    document that has one.
    """
    space = Workspace(spark, "distinct")
    groups = space.saved(duplicate_groups(spark, docs).select("doc_id", "text_key", "kept"))
    id_name, key_name = unused_name(docs, "group_id"), unused_name(docs, "group_key")
    key = [F.col("doc_id").alias(id_name), F.col("text_key").alias(key_name)]
    same_text = F.xxhash64(F.col("text").cast("binary")) == F.col(key_name)
    same_row = same_text & F.col("doc_id").cast("long").eqNullSafe(F.col(id_name))
    gone = groups.where("not kept").select(*key).distinct()
    # Both grow with the documents, so neither is sent to every task, however small it is now.
    rest = docs.join(gone.hint("merge"), same_row, "left_anti")
    repeated = space.saved(groups.where("kept").groupBy(*key).count().where("count > 1").drop("count"))
    if repeated.isEmpty():
        return rest
    once = rest.join(repeated, same_row, "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.join(repeated, same_row, "left_anti").unionByName(once)

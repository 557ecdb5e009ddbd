"""Token ids in seekable files of independent zstandard frames.

A file holds one frame for each document, its ids as little-endian unsigned 32-bit numbers, and ends with two
skippable frames: the document ids, and the seek table of the public seekable format (compressed size, size and
checksum of each frame, the checksum being the lower half of the content's xxHash64). A reader fetches the tables
from the end of the file and decompresses only the documents it wants. Any zstandard tool can still read the file.
"""

from __future__ import annotations

import functools
import itertools
import os
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchside.llm.store import Workspace, create, open_file
from pitchside.llm.words import slices

SKIPPABLE, SEEK_TABLE, SEEK_FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
KNOWN_WORDS = 700_000
WORDS_AT_ONCE = 4096
SLICE_BYTES = 2 << 20
FILE_BYTES = 256 << 20


class SeekableWriter:
    """Writes documents of token ids to one seekable file."""

    def __init__(self, stream, level: int = 1):
        self.stream, self.ids, self.entries = stream, [], []
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.written = 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        """Append one document; the format stores a missing id as the smallest 64-bit number."""
        content = np.ascontiguousarray(tokens, dtype="<u4").tobytes()
        frame = self.compressor.compress(content)
        self.stream.write(frame)
        self.written += len(frame)
        self.ids.append(np.iinfo(np.int64).min if doc_id is None else doc_id)
        self.entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        ids = np.array(self.ids, dtype="<i8").tobytes()
        self.stream.write(struct.pack("<II", SKIPPABLE, len(ids)) + ids)
        table = np.array([*self.entries, (8 + len(ids), 0, 0)], dtype=ENTRY)
        footer = struct.pack("<IBI", len(table), CHECKSUMS, SEEK_FOOTER)
        self.stream.write(struct.pack("<II", SEEK_TABLE, table.nbytes + len(footer)) + table.tobytes() + footer)
        self.stream.close()


class SeekableReader:
    """Reads single documents of a seekable file: ``reader[i]`` is the token ids of the ``i``-th document."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        file.seek(size - 9)
        frames, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEK_FOOTER or flags != CHECKSUMS:
            raise ValueError("the file does not end with a seek table with checksums")
        file.seek(size - 9 - frames * ENTRY.itemsize)
        self.entries = np.frombuffer(file.read(frames * ENTRY.itemsize), dtype=ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["compressed"], dtype=np.int64)])
        file.seek(int(self.starts[-2]) + 8)
        self.doc_ids = np.frombuffer(file.read(8 * (frames - 1)), dtype="<i8")
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, i: int) -> np.ndarray:
        entry = self.entries[i]
        self.file.seek(int(self.starts[i]))
        frame = self.file.read(int(entry["compressed"]))
        content = self.decompressor.decompress(frame, max_output_size=max(1, int(entry["size"])))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {i} does not match its checksum")
        return np.frombuffer(content, dtype="<u4")


class WordEncoder:
    """Encodes whole texts, asking the tokenizer once for each word among those seen lately.

    The tokenizer ignores case and its words never span white space, so a text's ids are those of its lower-cased parts.
    Special tokens such as ``<|endoftext|>`` are matched before that. Words
    are known for one to two generations of ``KNOWN_WORDS`` words; those in use move on to the next one.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        new = []
        for word in words.difference(self.known):
            if word in self.older:
                self.known[word] = self.older[word]
            else:
                new.append(word)
        # A word costs less as part of a long text. Its ids are those that begin before the next word does.
        for i in range(0, len(new), WORDS_AT_ONCE):
            part = [x.decode() for x in new[i : i + WORDS_AT_ONCE]]
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            starts = np.fromiter((first for first, _ in encoded.offsets), dtype=np.int64, count=len(encoded))
            cuts = [0, *(4 * np.searchsorted(starts, np.cumsum([len(x) + 1 for x in part]))).tolist()]
            ids = np.array(encoded.ids, dtype="<u4").tobytes()
            self.known.update(zip(new[i : i + WORDS_AT_ONCE], map(ids.__getitem__, map(slice, cuts, cuts[1:]))))

    def __call__(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text; the new words of all texts are encoded together."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {}, self.known
        words = [(text if b"<|" in text else text.lower()).split() for text in texts]
        self._learn(set(itertools.chain.from_iterable(words)))
        for parts in words:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, parts)), dtype="<u4")


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, whose known words serve all its tasks."""
    return WordEncoder(path)


def write_tokens(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text, append ``END_ID`` and write the documents in ascending ``doc_id`` order.

    Returns one row for each file: ``path``, its place in the order (``part``, ``number``), ``n_docs`` and
    ``n_tokens``. Null texts are empty documents; rows without a ``doc_id`` come first; repeated rows are written
    repeatedly. Only files listed here count: a retried task leaves unlisted ones behind.
    """
    space = Workspace(spark, "token-files")
    folder = f"{space.folder}/files"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, path, total, number = None, None, "", 0, 0
        done = lambda: pa.RecordBatch.from_pylist(
            [{"part": part, "number": number, "path": path, "n_docs": len(writer.ids), "n_tokens": total}]
        )
        for batch in slices(batches, "text", SLICE_BYTES):
            encode = encode or word_encoder(tokenizer_file)
            tokens = encode(text or b"" for text in batch.column("text").to_pylist())
            for part, doc_id, encoded in zip(batch.column("part").to_pylist(), batch.column("doc_id").to_pylist(), tokens):
                if writer is None:
                    stream, path = create(folder, ".tokens.zst")
                    writer, total = SeekableWriter(stream), 0
                ids = np.append(encoded, np.uint32(END_ID))
                writer.add(doc_id, ids)
                total += len(ids)
                if writer.written >= FILE_BYTES:
                    writer.close()
                    yield done()
                    writer, number = None, number + 1
        if writer is not None:
            writer.close()
            yield done()

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        # Rows without an id, or with the same one, are spread by their texts.
        .withColumn("_spread", F.xxhash64("text"))
        .repartitionByRange(F.col("doc_id").asc_nulls_first(), "_spread")
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "_spread")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    return space.saved(ordered.mapInArrow(run, "part long, number long, path string, n_docs long, n_tokens long"))


def read_tokens(files: DataFrame) -> DataFrame:
    """Read every document of ``files`` back: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its ids' bytes.
    """
    # One row for each file: the running total over them is a small window.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                with open_file(path) as file:
                    reader = SeekableReader(file)
                    for at in range(0, len(reader), 10_000):
                        ids = [reader[i] for i in range(at, min(at + 10_000, len(reader)))]
                        sizes = np.array([len(x) for x in ids])
                        docs = reader.doc_ids[at : at + len(ids)]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(docs, mask=docs == np.iinfo(np.int64).min),
                                pa.array(start + np.cumsum(sizes) - sizes),
                                pa.array(sizes),
                                pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                            ],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )
                        start += int(sizes.sum())

    n = max(1, files.count())
    return placed.repartition(n).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")

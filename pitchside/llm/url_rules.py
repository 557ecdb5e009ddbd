"""URL filter: allow and block rules in a sorted digest array.

Rule strings (host and path prefix, like ``example.com/en/``) are hashed with 64-bit xxHash and sorted. Tasks map
the array from a file, so all workers of a machine share one copy in memory whatever the number of rules, probe it
with a vectorised binary search, and compare the stored strings to rule out hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.store import Workspace, create

ALLOW, BLOCK = "allow", "block"
DEFAULT = ALLOW
# Rules of this library's own crawl: the English part of two hosts, two countries' sites under one domain.
RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def write_digests(rules: Iterable[tuple[str, str]], out: BinaryIO) -> None:
    """Write the index of ``rules`` (string, verdict). Of equal rule strings, ``block`` wins.

    The file holds 64-bit numbers: the counts, the distinct path lengths, the sorted keys and the ends of the rule
    strings, then a byte for each verdict and the strings themselves, all in key order.
    """
    verdicts: dict[bytes, bool] = {}
    for rule, verdict in rules:
        if "/" not in rule:
            raise ValueError(f"a rule needs a host and a path that starts with '/': {rule!r}")
        verdicts[rule.encode()] = verdicts.get(rule.encode(), False) or verdict == BLOCK
    texts = list(verdicts)
    keys = np.fromiter((xxhash.xxh64_intdigest(t) for t in texts), dtype=np.uint64, count=len(texts))
    order = np.argsort(keys, kind="stable")
    lengths = np.unique([len(t) - t.index(b"/") for t in texts]).astype(np.uint64)
    out.write(np.array([len(texts), len(lengths)], dtype=np.uint64).tobytes() + lengths.tobytes())
    out.write(keys[order].tobytes())
    out.write(np.cumsum([len(texts[i]) for i in order], dtype=np.uint64).tobytes())
    out.write(bytes(verdicts[texts[i]] for i in order))
    out.write(b"".join(texts[i] for i in order))


class Digests:
    """A memory-mapped index that finds the longest rule for each URL."""

    def __init__(self, path: str):
        size, n_lengths = (int(x) for x in np.fromfile(path, dtype=np.uint64, count=2))
        at = 16
        self.lengths = np.fromfile(path, dtype=np.uint64, count=n_lengths, offset=at).astype(int)
        at += 8 * n_lengths
        mapped = lambda kind, n, at: np.memmap(path, kind, "r", at, (n,)) if n else np.zeros(0, dtype=kind)
        self.keys = mapped(np.uint64, size, at)
        self.ends = mapped(np.uint64, size, at + 8 * size)
        self.blocks = mapped(np.uint8, size, at + 16 * size)
        self.texts = mapped(np.uint8, int(self.ends[-1]) if size else 0, at + 17 * size)

    def _text(self, i: int) -> bytes:
        return self.texts[int(self.ends[i - 1]) if i else 0 : int(self.ends[i])].tobytes()

    def _candidates(self, host: str, path: str) -> Iterator[bytes]:
        """Every rule string that would fit, the host and each parent domain with each stored path length."""
        content = path.encode()
        while host:
            for n in self.lengths[self.lengths <= len(content)]:
                yield host.encode() + content[:n]
            host = host.partition(".")[2]

    def longest(self, hosts: Iterable[str], paths: Iterable[str]) -> list[tuple[str | None, str]]:
        """For each URL its longest rule (of equally long ones, that of the longer host) and the verdict."""
        found: list[tuple[str | None, str]] = []
        owners, probes = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            found.append((None, DEFAULT))
            for text in self._candidates(host, path):
                owners.append(i)
                probes.append(text)
        keys = np.fromiter((xxhash.xxh64_intdigest(t) for t in probes), dtype=np.uint64, count=len(probes))
        first = np.searchsorted(self.keys, keys, side="left")
        last = np.searchsorted(self.keys, keys, side="right")
        best = np.full(len(found), -1)
        for k in np.flatnonzero(last > first):
            for at in range(first[k], last[k]):
                if self._text(at) == probes[k] and len(probes[k]) > best[owners[k]]:
                    best[owners[k]] = len(probes[k])
                    found[owners[k]] = (probes[k].decode(), BLOCK if self.blocks[at] else ALLOW)
        return found


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id``, ``url``).

    The host follows the first ``://``, with A-Z lower-cased; the path runs to ``?``, ``#`` or the end. Both are
    empty for a null URL or one without ``://``. A rule fits its host and all subdomains when the path starts with
    the rule's; the longest wins, and URLs that no rule fits are allowed. Repeated rows are judged alike.
    """
    # Spark copies the file from the shared folder to every executor, where tasks map it.
    out, path = create(Workspace(spark, "url-rules").folder, ".digests")
    with out:
        write_digests(rules, out)
    spark.sparkContext.addFile(path)
    name = path.rpartition("/")[2]

    @F.pandas_udf("rule string, verdict string")
    def probe(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = Digests(SparkFiles.get(name))
        for hosts, paths in batches:
            yield pd.DataFrame(index.longest(hosts, paths), columns=["rule", "verdict"])

    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return (
        pages.select("page_id", F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
        .withColumn("_found", probe("host", "path"))
        .select("page_id", "host", "path", "_found.rule", "_found.verdict")
    )

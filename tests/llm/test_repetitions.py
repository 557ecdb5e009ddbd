"""Periodic runs and repeated passages against brute force, on made-up texts of few words."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchside.llm import periodic_runs, substring_duplicates
from pitchside.llm import words as w
from pitchside.llm.suffix_tree import SuffixTree

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def plain_runs(s):
    """Every run, by trying each period at each position."""
    found = []
    for q in range(1, len(s) // 4 + 1):
        i = 0
        while i + q < len(s):
            j = i
            while j + q < len(s) and s[j] == s[j + q]:
                j += 1
            length = j + q - i
            shorter = any(all(s[k] == s[k + d] for k in range(i, j + q - d)) for d in range(1, q))
            if j > i and length >= max(6, 4 * q) and not shorter:
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_words(rng):
    s = [str(rng.randint(1, rng.choice([1, 2, 3]))) for _ in range(rng.randint(0, 40))]
    period, start = rng.randint(1, 5), rng.randint(0, 20)
    return [s[start + (i - start) % period] if i >= start and rng.random() < 0.99 else x for i, x in enumerate(s)] if len(s) > 25 else s


@pytest.mark.parametrize("seed", range(5))
def test_suffixes_agree_as_long_as_their_symbols_do(seed):
    s = np.random.default_rng(seed).integers(1, 3, 60)
    tree = SuffixTree(s)
    text = [*s.tolist(), 0]
    assert [text[i:] for i in np.argsort(tree.rank)] == sorted(text[i:] for i in range(len(text)))
    a, b = (x.ravel() for x in np.meshgrid(np.arange(60), np.arange(60)))
    a, b = a[a != b], b[a != b]
    plain = [next(k for k in range(61) if text[i + k] != text[j + k]) for i, j in zip(a, b)]
    assert tree.common(a, b).tolist() == plain


def test_runs_equal_brute_force():
    rng = random.Random(5)
    texts = [periodic_words(rng) for _ in range(800)]
    assert sum(len(plain_runs(t)) > 0 for t in texts) > 100
    words = w.split(pa.array([" ".join(t).encode() for t in texts]))
    runs, of = periodic_runs.find_runs(words)
    found = [[] for _ in texts]
    for (start, length, period), text in zip(runs.tolist(), of.tolist()):
        found[text].append((start - int(words.first[text]), length, period))
    assert found == [plain_runs(t) for t in texts]


def test_collapsed_texts_keep_the_first_period(spark):
    long = " ".join(f"w{i % 3000}" for i in range(15_000))
    rows = [(1, "go a b a b a b a b a end", "x"), (2, None, "x"), (3, "", None), (4, "one two", "x"), (4, "one two", "x"), (5, "é " * 6, "x"), (None, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `runs` string")
    got = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in periodic_runs.collapse_runs(docs).collect()}
    assert got == {
        (1, "go a b end"): [(1, 9, 2)], (2, ""): [], (3, ""): [], (4, "one two"): [], (5, "é"): [(0, 6, 1)],
        (None, " ".join(f"w{i}" for i in range(3000))): [(0, 15_000, 3000)],
    }
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_strongest_run_breaks_ties_by_start(spark):
    runs = "array(struct(9L, 8L, 2L), struct(10L, 9L, 2L), struct(20L, 18L, 4L))"
    best = periodic_runs.strongest(F.expr(runs).cast(f"array<{periodic_runs.RUN}>"))
    assert tuple(spark.range(1).select(best.alias("r")).first().r) == (10, 9, 2)


def plain_removal(rows):
    """Words in windows seen earlier, going through the documents in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        words = words_of(text)
        kept = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                kept[i : i + 20] = [False] * 20
            seen.add(window)
        out[doc_id] = len(words), kept.count(False), " ".join(x for x, k in zip(words, kept) if k)
    return out


@pytest.mark.parametrize("slice_bytes", [500, 4 << 20])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, slice_bytes):
    rng = random.Random(6)
    vocabulary = [f"w{i}é" for i in range(40)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(15, 60))] for _ in range(12)]
    rows = []
    for doc_id in rng.sample(range(-500, 500), 150):
        parts = [x for _ in range(rng.randint(0, 4)) for x in (*rng.choice(passages), *rng.choices(vocabulary, k=rng.randint(0, 9)))]
        rows.append((doc_id, " ".join(parts)))
    rows += [(9001, None), (9002, ""), (9003, "\n".join(passages[0])), (None, " ".join(passages[1])), (9004, " ".join(["same"] * 50)), rows[3]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_words string").repartition(5)
    monkeypatch.setattr(substring_duplicates, "SLICE_BYTES", slice_bytes)
    found = substring_duplicates.remove_copies(spark, docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == plain_removal(rows)
    assert substring_duplicates.remove_copies(spark, docs.limit(0)).count() == 0

"""The training-data operators against brute force, exact round trips and held-out accuracy, on made-up small rows."""

import base64
import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchside.llm import (
    arc,
    contamination,
    context_tree,
    main_text,
    mixing,
    near_duplicates,
    quality,
    text_scores,
    token_files,
    toxicity,
    url_rules,
)
from pitchside.llm.jobs import tokenizer_path
from pitchside.llm.toxicity import id_remainder

DOCS = "doc_id long, text string, source string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, an empty text, a repeated row, ties, one very long text and a clashing column name."""
    rng = random.Random(4)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(900)]
    base = [" ".join(rng.choice(words) for _ in range(n)) for n in (120, 90, 60, 3, 8)]
    near = base[0].split()
    near[60] = "changed"
    rows = [(i, t, "ab"[i % 2], "x") for i, t in enumerate(base)]
    rows += [(10, " ".join(near), "a", None), (11, base[0].upper(), None, "x"), (11, base[0].upper(), None, "x")]
    rows += [(12, None, "a", "x"), (13, "", "b", "x"), (14, " \n\t ", "b", "x"), (None, base[1], "a", "x")]
    rows += [(15, " ".join(rng.choice(words) for _ in range(60_000)), "c", "x")]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def link_groups(rows):
    """Smallest reachable id of each document, from all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = lower(text).split() if text else []
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("block", [4, 512])
def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(block)
    rows = []
    for _ in range(12):
        base = [f"v{rng.randrange(3000)}" for _ in range(rng.randint(3, 90))]
        for _ in range(rng.choice([1, 2, 14])):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(text) // 25))):
                text[rng.randrange(len(text))] = f"v{rng.randrange(3000)}"
            rows.append((len(rows) * 7 % 1009, " ".join(text)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.duplicate_groups(spark, df).collect()}
    assert got == link_groups(rows)


def test_groups_of_documents_with_the_largest_and_smallest_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    ids = [sign * ((1 << 63) - 1 - i) for i in range(7) for sign in (1, -1)]
    docs = spark.createDataFrame([(x, f"{text} end{i}") for i, x in enumerate(ids)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.duplicate_groups(spark, docs).collect()} == {min(ids)}


def test_texts_keep_their_token_ids_when_encoded_together(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 20)
    monkeypatch.setattr(token_files, "WORDS_AT_ONCE", 7)
    encode = token_files.WordEncoder(tokenizer_path())
    rng = random.Random(12)
    pool = ["Straße", "don't", "e\u0301te\u0301", "a\u00a0b", "\u0301x", "<|endoftext|>", "x<|endoftext|>Y", "漢字", "12.5%", "\u200d", "Ünï", "I'LL", "🙂🙃"]
    texts = ["  ".join(rng.choice([*pool, f"w{rng.randint(0, 60)}"]) for _ in range(rng.randint(0, 12))) for _ in range(200)]
    for i in range(0, 200, 20):
        plain = [encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts[i : i + 20]]
        assert [x.tolist() for x in encode(t.encode() for t in texts[i : i + 20])] == plain


def test_keep_distinct_leaves_one_document_of_each_group(spark, odd_docs):
    kept = near_duplicates.keep_distinct(spark, odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted((r.doc_id for r in kept.collect()), key=lambda i: -1 if i is None else i)
    # 10 repeats 0 and the row without an id repeats 1. 11 differs in its accented capitals, and was there twice. Texts
    # without words are nobody's copies.
    assert ids == [0, 1, 2, 3, 4, 11, 12, 13, 14, 15]


def test_quality_measures_equal_counting(spark, odd_docs):
    extra = spark.createDataFrame([(20, "a b c d\n" * 30 + "x#$ y", "a", "x"), (21, "é " * 55, "a", "x")], DOCS)
    docs = odd_docs.unionByName(extra)
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    got = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.judge(docs).collect()}
    want = set()
    for doc_id, text in texts:
        words = WORD.findall(text or "")
        runs = list(zip(words, words[1:], words[2:]))
        inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)} if len(runs) < 5000 else None
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        if inside is None:
            inside = next(g[5] for g in got if g[:5] == row)
        want.add((*row, inside if isinstance(inside, int) else len(inside)))
    assert got == want
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {0, 1, 2, 10, 11, 15, None}


def test_leaks_equal_a_window_scan(spark):
    rng = random.Random(8)
    vocabulary = [f"t{i}" for i in range(40)]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(n))) for i, n in enumerate((25, 12, 10, 4, 1))]
    items += [(9, None), (8, ",.!"), (0, items[0][1])]
    docs = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 80)))) for i in range(60)]
    docs += [(90, "Zz, " + items[0][1].upper().replace(" ", " - ") + "!"), (91, None), (92, "")]
    found = contamination.find_leaks(
        spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    for row in found:
        words, hit, names = split(dict(docs)[row.doc_id]), set(), set()
        for item, text in items:
            pattern = split(text)
            n = min(10, len(pattern))
            for p in range(len(pattern) - n + 1 if pattern else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == pattern[p : p + n]:
                        hit |= set(range(at, at + n))
                        names.add(item)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
    assert next(r for r in found if r.doc_id == 90).contaminated


def test_water_filling_caps_and_shares_by_weight():
    targets = mixing.water_fill(np.array([10.0, 100.0, 90.0]), np.array([3.0, 1.0, 1.0]))
    assert targets.tolist() == [30.0, 85.0, 85.0]


def test_mix_meets_targets_and_reruns_agree(spark, odd_docs):
    rows = [(i, "w " * (1 + i * 37 % 90), "abc"[i % 3], "x") for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    taken = mixing.repetitions(spark, docs)
    by_source = taken.groupBy("source").agg(F.first("target"), F.sum(F.col("size") * F.col("copies"))).collect()
    assert all(abs(got - target) < 0.02 * target for _, target, got in by_source)
    assert sorted(taken.collect()) == sorted(mixing.repetitions(spark, docs.repartition(5)).collect())
    mixed = mixing.mixed(spark, odd_docs)
    assert mixed.columns == odd_docs.columns
    copies = mixing.repetitions(spark, odd_docs).agg(F.sum(F.col("copies") * F.col("equal_rows")), F.max("copies")).first()
    assert mixed.count() == copies[0] and copies[1] <= 3


def test_a_long_document_is_taken_as_often_as_its_source():
    # One document of 20,000 words heads a group of short ones, whose source is mixed at 0.3.
    sizes = np.array([20_000, *[100 + i % 300 for i in range(499)]])
    taken, words = np.zeros(len(sizes)), []
    rng = np.random.default_rng(5)
    for _ in range(1000):
        keys, draws = rng.integers(-(1 << 62), 1 << 62, len(sizes)), rng.random(len(sizes))
        columns = {"row_key": keys, "draw": draws, "size": sizes, "equal_rows": 1, "part": 0}
        group = pd.DataFrame(columns | {"source_size": sizes.sum(), "target": 0.3 * sizes.sum()})
        copies = mixing._repetitions(group)["copies"].to_numpy()
        taken += copies
        words.append(copies @ sizes)
    assert abs(taken[0] / 1000 - 0.3) < 0.06 and abs(taken[1:].mean() / 1000 - 0.3) < 0.01
    assert np.abs(np.array(words) / sizes.sum() - 0.3).max() < 0.01


def test_token_files_give_back_every_document(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    docs = odd_docs.unionByName(spark.createDataFrame([(30, "It's <|endoftext|> İ, Σ. A　b", "a", "x")], DOCS))
    got = sorted(map(tuple, token_files.read_tokens(token_files.write_tokens(spark, docs, path)).collect()), key=lambda r: r[1])
    tokenizer = token_files.Tokenizer.from_file(path)
    want, start = [], 0
    rows = sorted(docs.collect(), key=lambda r: (-1 if r.doc_id is None else r.doc_id, r.text or ""))
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        want.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_a_damaged_frame_is_noticed(tmp_path):
    path = tmp_path / "one.zst"
    with open(path, "wb") as out:
        writer = token_files.SeekableWriter(out)
        writer.add(5, np.arange(100, dtype=np.uint32))
        writer.close()
    content = bytearray(path.read_bytes())
    reader = token_files.SeekableReader(pa.BufferReader(bytes(content)))
    assert reader.doc_ids.tolist() == [5] and reader[0].tolist() == list(range(100))
    reader.entries = reader.entries.copy()
    reader.entries["checksum"][0] ^= 1
    with pytest.raises(ValueError):
        reader[0]


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://a.com/x", "https://EXAMPLE.com/en/1?q", "http://www.example.com/en/", "http://b.net/es/#x", "http://net/fr/"]
    urls += ["http://notnet/fr/", "http://x.com", "no scheme", "", None]
    rows = url_rules.judge_urls(spark, spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    got = [r.rule for r in sorted(rows)]
    assert got == ["com/", "example.com/en/", "www.example.com/en/", "net/es/", "net/fr/", None, None, None, None, None]
    assert {r.verdict for r in rows if r.rule is None} == {"allow"}


def test_digests_with_equal_keys_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda text: 7)
    with open(tmp_path / "rules", "wb") as out:
        url_rules.write_digests([("a.org/", "block"), ("b.org/", "allow")], out)
    index = url_rules.Digests(str(tmp_path / "rules"))
    assert index.longest(["b.org", "a.org", "c.org"], ["/", "/", "/"]) == [("b.org/", "allow"), ("a.org/", "block"), (None, "allow")]


def arc_file(version, records):
    head = {1: "a b c d e", 2: "a b c d e f g h i j"}[version]
    block = f"{version} 0 x\n{head}\n\n".encode()
    out = f"filedesc://x 0.0.0.0 19990101000000 text/plain {len(block)}\n".encode() + block
    for uri, date, body in records:
        middle = "" if version == 1 else "200 - - 0 x.arc "
        out += f"{uri} 192.0.2.1 {date} text/html {middle}{len(body)}\n".encode() + body + b"\n"
    return out


def test_archives_of_both_versions_become_warc(spark, tmp_path):
    # The captures are made up for this test; one address holds a space.
    page = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n<p>same</p>\n\n"
    (tmp_path / "one.arc").write_bytes(arc_file(1, [("http://a/ b", "19990102030405", page), ("http://e", "1999", b"")]))
    (tmp_path / "two.arc").write_bytes(arc_file(2, [("http://c", "20000102030405", page)]))
    paths = spark.createDataFrame([(str(p),) for p in sorted(tmp_path.iterdir())], "path string")
    rows = {r.uri: r for r in arc.read_warc(arc.convert(spark, paths)).collect()}
    body = b"<p>same</p>\n\n"
    assert rows["http://a/ b"].record_type == "response" and rows["http://a/ b"].date == "1999-01-02T03:04:05Z"
    again = rows["http://c"]
    assert (again.record_type, again.refers_to_uri, again.payload_bytes) == ("revisit", "http://a/ b", len(body))
    assert again.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
    assert rows["http://e"].payload_bytes == 0 and rows["http://e"].date == "1999-01-01T00:00:00Z"


def test_damaged_archive_is_an_error():
    content = arc_file(1, [("http://a", "1999", b"abc")])[:-3]
    with pytest.raises(ValueError):
        list(arc.read_arc(io.BytesIO(content)))


def test_main_text_drops_furniture_and_template(spark):
    # Made-up pages without an article element: the site's slogan is in no marked element.
    page = (
        "<body><nav>Home</nav><div><h1>T{0} &amp; co</h1><p>First{0}<br>line  <b>bo</b>ld<p>Second{0}</div>"
        "<section><span>Best site ever</span></section><div class='comments'><p>me{0}</div><footer>f</footer>"
    )
    rows = [(i, "http://h/x", page.format(i)) for i in range(8)] + [(20, None, None), (21, "http://h/y", "")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "T3 & co\n\nFirst3 line bold\n\nSecond3"
    assert got[20] == got[21] == ""


def test_templates_find_the_text_of_pages_without_telling_names(spark, monkeypatch):
    # Made-up pages of two sites that name nothing: menus, notices and footers are told by their sameness alone.
    site = "<div class='xa'><div class='xb'>{0} start | {0} shop</div><div class='xc'>{1}</div><div class='xd'>Call {0} now</div></div>"
    article = lambda i: f"<h2>Story {i}</h2><p>It was day {i}.</p>" + f"<p>More of {i}.</p>" * (i % 3)
    rows = [(i, f"http://{host}/{i}", site.format(host, article(i))) for i, host in enumerate(["x.org", "y.org"] * 12)]
    want = {i: "\n\n".join([f"Story {i}", f"It was day {i}."] + [f"More of {i}."] * (i % 3)) for i, _, _ in rows}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")

    def found(table):
        return {r.page_id: r.text for r in main_text.extract_main_text(spark, table).collect()}

    for table in (pages.coalesce(1), pages.repartition(24)):
        assert found(table) == want
    # A host in several groups has the same template.
    monkeypatch.setattr(main_text, "GROUP_BYTES", 700)
    assert found(pages) == want
    assert main_text.main_text(rows[0][2]) != want[0]


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'><article>{0}</article><div class='comments'><article>me</article></div></div>",
        "<div>Our site</div><div class='elementor-widget'><div>{0}</div></div><div class='widget'><a>Share</a></div>",
        "<article>Old news</article><div class='social'><article>{0}</article></div>",
        "<div class='has-comments'>{0}<div class='comments'>me too</div></div><div class='ad'>Buy now</div>",
        "<div>A long plain notice of more words than the article itself has in it</div><div class='widget'><article>{0}</article></div>",
        "<article>{0}<div class='ad'>Buy now</div></article><div class='related'><article>Other story</article></div>",
    ],
)
def test_wrappers_named_like_furniture_keep_their_article(page):
    # Made-up pages.
    text = main_text.main_text(page.format("<p>One two three four five.</p><p>Six seven eight.</p>"))
    assert "One two three four five.\n\nSix seven eight." in text
    assert not any(word in text for word in ("me", "Share", "Buy", "Other"))


def test_deeply_nested_pages_keep_their_article_and_drop_scripts():
    deep = 20_000
    inner = "<script>var a;</script><nav>menu</nav><p>Deep</p>"
    page = f"<article><p>First</p>{'<div>' * deep}{inner}{'</div>' * deep}<p>Last</p></article><p>outside</p>"
    assert main_text.main_text(page) == "First\n\nDeep\n\nLast"
    root = main_text.parse(page)
    main_text.mark_texts(root)
    main_text.name_slots(root)
    assert main_text.match(root, root)[0] > deep
    assert main_text.main_text(page, frozenset([root.elements()[0].elements()[0].mark])) == "Deep\n\nLast"


def test_context_tree_is_a_distribution():
    data = np.frombuffer(b"\xff" * context_tree.DEPTH + b"abracadabra abracadabra\xff", np.uint8)
    keys, counts = np.unique(context_tree.sequences(data), return_counts=True)
    levels = context_tree.levels_between(context_tree.Level(*context_tree.decisions(keys, counts)), context_tree.DEPTH, 0)
    ones = np.ones(len(levels[0].keys))
    tables = context_tree.predictions(levels, 0 * ones, ones)[0]
    for context in (b"abrac", b"zzabr", b"\xff\xff\xff\xff\xff"):
        start = int.from_bytes(context.rjust(context_tree.DEPTH, b"\xff")[::-1], "big") << 8
        logs = context_tree.code_lengths(np.uint64(start) + np.arange(256, dtype=np.uint64), tables)
        assert np.exp(logs).sum() == pytest.approx(1)


def one_tree(sequences):
    """The prediction tables of one tree over all ``sequences``."""
    keys, counts = np.unique(sequences, return_counts=True)
    levels = context_tree.levels_between(context_tree.Level(*context_tree.decisions(keys, counts)), context_tree.DEPTH, 0)
    ones = np.ones(len(levels[0].keys))
    return context_tree.predictions(levels, 0 * ones, ones)[0]


def sequences_of(text):
    return context_tree.sequences(np.frombuffer(b"\xff" * context_tree.DEPTH + text, np.uint8))


def test_a_byte_seven_places_back_tells_what_follows():
    rng = random.Random(3)
    text = b"".join(rng.choice([b"1-same-x", b"2-same-y"]) for _ in range(400))
    logs = context_tree.code_lengths(sequences_of(b"1-same-x2-same-y"), one_tree(sequences_of(text)))
    assert np.exp(logs[[7, 15]]).min() > 0.9


@pytest.mark.parametrize("common", [100, text_scores.COMMON_SEQUENCES])
def test_scores_from_stored_parts_equal_those_of_one_tree(spark, odd_docs, monkeypatch, common):
    monkeypatch.setattr(text_scores, "COMMON_SEQUENCES", common)
    got = text_scores.score_texts(spark, odd_docs, F.lit(False)).collect()
    texts = [(r.doc_id, sequences_of(lower(r.text).encode() + b"\xff")) for r in odd_docs.collect()]
    tables = one_tree(np.concatenate([t for _, t in texts]))
    want = {doc_id: context_tree.code_lengths(t, tables).sum() / np.log(10) for doc_id, t in texts}
    assert len(got) == len(texts) and all(r.score == pytest.approx(want[r.doc_id], rel=1e-5) for r in got)
    sizes = {doc_id: len(t) for doc_id, t in texts}
    assert all(r.bits_per_byte * sizes[r.doc_id] == pytest.approx(-r.score * np.log2(10)) for r in got)


def test_scores_of_held_out_texts_beat_word_frequencies(spark, odd_docs):
    rng = random.Random(2)
    parts = ["ba", "ke", "lo", "mi", "nu"]
    rows = [(i, " ".join("".join(rng.choice(parts) for _ in range(4)) for _ in range(80)), "a", "x") for i in range(100, 300)]
    docs = spark.createDataFrame(rows, DOCS).unionByName(odd_docs)
    got = text_scores.score_texts(spark, docs, id_remainder("doc_id", 10) == 0).collect()
    assert len(got) == docs.count()
    held = [r for r in got if r.held_out and (r.doc_id or 0) >= 100]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score < 0 and r.n_known <= r.n_tokens for r in got)


def test_toxic_texts_are_found_among_held_out_ones(spark, odd_docs):
    # "grak" and its endings are made-up insults.
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(100, 900):
        words = [f"v{rng.randrange(400)}" for _ in range(40)]
        if i % 8 == 0:
            words[5], words[20] = f"grak{rng.randrange(99)}", "blorgh"
        rows.append((i, " ".join(words), "a", "x"))
        labels.append((i, int(i % 8 == 0)))
    docs = spark.createDataFrame(rows, DOCS).unionByName(odd_docs)
    known = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(spark, docs, known, id_remainder("doc_id", 4) == 2).collect()
    held = [r for r in got if r.held_out and r.doc_id >= 100]
    assert sum(r.predicted == (r.doc_id % 8 == 0) for r in held) > 0.97 * len(held)
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)


def test_row_filters_leave_columns_with_clashing_names_alone(spark, odd_docs):
    names = ["group_id", "group_key", "mix_key", "_Mix_Key", "mix_copies", "size", "text_key", "set_key", "part", "a.b"]
    wide = odd_docs.withColumns({n: F.concat(F.lit(n), F.coalesce("doc_id", F.lit(-1))) for n in names})
    benchmark = spark.createDataFrame([(1, odd_docs.where("doc_id = 2").first().text, 5)], "item_id long, text string, doc_id int")
    for keep in (
        quality.keep_good,
        lambda docs: near_duplicates.keep_distinct(spark, docs),
        lambda docs: contamination.drop_leaks(spark, docs, benchmark),
        lambda docs: mixing.mixed(spark, docs),
    ):
        rows, plain = keep(wide).collect(), keep(odd_docs)
        assert rows and rows[0].__fields__ == wide.columns
        assert all(r[n] == f"{n}{-1 if r.doc_id is None else r.doc_id}" for r in rows for n in names)
        assert sorted(map(str, (r.doc_id for r in rows))) == sorted(str(r.doc_id) for r in plain.collect())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    held_out = id_remainder("doc_id", 4) == 2
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    results = [
        near_duplicates.duplicate_groups(spark, docs),
        near_duplicates.keep_distinct(spark, docs),
        quality.judge(docs),
        mixing.mixed(spark, docs),
        text_scores.score_texts(spark, docs, held_out),
        toxicity.score_toxicity(spark, docs, labels, held_out),
        token_files.read_tokens(token_files.write_tokens(spark, docs, path)),
        contamination.find_leaks(spark, docs, spark.createDataFrame([], "item_id long, text string")),
        main_text.extract_main_text(spark, spark.createDataFrame([], "page_id long, url string, html string")),
        url_rules.judge_urls(spark, spark.createDataFrame([], "page_id long, url string")),
        arc.read_warc(arc.convert(spark, spark.createDataFrame([], "path string"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)

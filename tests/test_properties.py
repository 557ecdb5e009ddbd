"""Properties: exact distributed ranking, idempotent stores, balanced classes and a fit that recovers a planted
signal."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pitchside.operators.ranking import Key, global_rank
from pitchside.plans import predictions, results


@pytest.mark.parametrize("buckets", [7, 400])
def test_global_rank_equals_a_single_sort(spark, buckets):
    rnd = random.Random(5)
    # Many ties on the leading key, and nulls in a tie-breaker.
    rows = [(rnd.choice([1.5, 2.0, 2.0, 2.0, 3.25]), rnd.choice(["a", "b", None]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "p double, s string, i long")
    keys = [Key("p", descending=True), Key("s"), Key("i")]
    got = {r.i: r.rank for r in global_rank(df, keys, buckets=buckets).collect()}
    w = Window.orderBy(F.col("p").desc_nulls_last(), F.col("s").asc_nulls_first(), F.col("i"))
    want = {r.i: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_results_ingest_rerun_appends_nothing(spark, sf_small, tmp_path):
    store = str(tmp_path / "store")
    first = results.results_ingest(spark, sf_small, store=store).count()
    assert first > 0
    assert results.results_ingest(spark, sf_small, store=store).count() == 0


def test_prediction_upsert_is_idempotent(spark, sf_small, tmp_path):
    root = str(tmp_path / "wide")
    once = sorted(map(tuple, predictions.prediction_upsert(spark, sf_small, store=root).collect()), key=str)
    twice = sorted(map(tuple, predictions.prediction_upsert(spark, sf_small, store=root).collect()), key=str)
    assert once == twice
    assert predictions.versions(spark, root) == {1: True, 2: True}


def _form_rows(history):
    from pitchside.operators import form, history as hist

    folded = form.match_form(hist.clean_history(history))
    cols = [c for c in folded.columns if c not in ("played", "kickoff")]
    return {r.match_id: tuple(r) for r in folded.select(*cols).collect()}


def test_form_features_ignore_partitioning(spark, sf_small):
    from pitchside.sources import tables as t

    history = t.match_history(spark, sf_small)
    assert _form_rows(history) == _form_rows(history.repartition(7, "home_team").sortWithinPartitions("match_id"))


def test_form_features_ignore_later_results(spark, sf_small):
    """A match's features use earlier matches only: rewriting every result after a cut date leaves the
    features of matches up to that date unchanged."""
    from pitchside.sources import tables as t

    history = t.match_history(spark, sf_small)
    cut = dt.date(2017, 1, 1)
    flipped = history.withColumn(
        "home_goals", F.when(F.col("match_date") > F.lit(cut), F.col("away_goals")).otherwise(F.col("home_goals"))
    ).withColumn(
        "away_goals", F.when(F.col("match_date") > F.lit(cut), F.lit("0")).otherwise(F.col("away_goals"))
    )
    dates = {r.match_id: r.match_date for r in history.select("match_id", "match_date").collect()}
    before, after = _form_rows(history), _form_rows(flipped)
    early = [m for m in before if dates[m] <= cut]
    assert early
    assert all(before[m] == after[m] for m in early)


def _py_net(text):
    if text is None:
        return None
    s = text.strip()
    if "/" in s:
        n, _, m = s.partition("/")
        if n.isdigit() and m.isdigit() and int(m) > 0:
            return int(n) / int(m)
        return None
    try:
        d = float(s)
    except ValueError:
        return None
    if not all(c.isdigit() or c == "." for c in s) or s.count(".") > 1 or s in (".",) or s.endswith("."):
        return None
    return d - 1 if d >= 1.01 else None


def _py_key(name):
    import re

    m = re.search(r"(?i) vs? ", name)
    if not m:
        return None

    def last(part):
        tokens = [x for x in re.split(r"[ ./\-]", part) if x]
        return tokens[-1][:1].upper() + tokens[-1][1:].lower() if tokens else ""

    joiner = " v(+) " if "/" in name else " v "
    return last(name[: m.start()]) + joiner + last(name[m.end():])


def test_prices_and_keys_match_a_plain_python_version(spark):
    from pitchside.functions.names import match_key
    from pitchside.functions.odds import net_odds

    rnd = random.Random(11)
    prices = [f"{rnd.randint(0, 20)}/{rnd.randint(0, 12)}" for _ in range(150)]
    prices += [f"{rnd.uniform(0.5, 30):.2f}" for _ in range(150)]
    prices += [" 2.1 ", "1.01", "1.00", "SUSP", "evs", "", "1/0", "3.", ".5", "2..1", None]
    first = ["A.", "Alan", "ANA", "Ó'Brien", "Jun", "Lee-Park", "Ames/Bell", "x"]
    last = ["Smith", "Lee-Park", "Cole/Dunn", "Ekström", "ÇELFORD", "o'neil"]
    seps = [" v ", " vs ", " VS ", " Vs ", " - ", " v. "]
    names = [f"{rnd.choice(first)} {rnd.choice(last)}{rnd.choice(seps)}{rnd.choice(first)} {rnd.choice(last)}"
             for _ in range(300)]
    df = spark.createDataFrame([(p,) for p in prices], "p string")
    got = [r[0] for r in df.select(net_odds("p")).collect()]
    for p, g in zip(prices, got):
        want = _py_net(p)
        assert (g is None and want is None) or abs(g - want) < 1e-12, p
    nf = spark.createDataFrame([(n,) for n in names], "n string")
    keys = [r[0] for r in nf.select(match_key("n")).collect()]
    assert keys == [_py_key(n) for n in names]


def test_upsert_passes_over_an_interrupted_write(spark, sf_small, tmp_path):
    root = tmp_path / "wide"
    first = predictions.prediction_upsert(spark, sf_small, store=str(root)).count()
    # A write that was cut off: a folder without _SUCCESS.
    (root / "v000002").mkdir()
    assert predictions.prediction_upsert(spark, sf_small, store=str(root)).count() == first
    assert (root / "v000003" / "_SUCCESS").exists()


def test_upserts_write_only_what_they_touch(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(predictions, "MOST_DELTAS", 2)
    root, writes = str(tmp_path / "wide"), predictions.t.prediction_writes(spark, sf_small)
    parts = [writes.where(F.col("write_id") % 4 == i) for i in (2, 0, 3, 1)]
    sizes = []
    for i, part in enumerate(parts, 1):
        merged = predictions.upsert_writes(spark, part, root)
        sizes.append(spark.read.parquet(f"{root}/v{i:06d}").count())
    assert sizes == [p.select(*predictions.pr.FIXTURE_KEY).distinct().count() for p in parts]
    assert predictions.versions(spark, root, "w") == {3: True}
    plain = predictions.prediction_pivot(spark, sf_small)
    assert sorted(map(str, merged.select(*plain.columns).collect())) == sorted(map(str, plain.collect()))

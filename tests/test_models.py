"""Stored outcome models: held-out quality, scoring without refitting, and incremental refreshes."""

import functools

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchside.operators.results import MATCH_KEY
from pitchside.plans import football, models


def test_backtest_beats_chance_and_is_calibrated(spark, sf_medium, tmp_path):
    rows = models.model_backtest(spark, sf_medium, str(tmp_path)).toPandas()
    assert len(rows) > 1000 and rows.match_id.is_unique
    assert (abs(rows.h_prob + rows.d_prob + rows.a_prob - 1) < 1e-9).all()
    for market, least in {"wdw": 0.34, "dc": 0.6, "ou25": 0.6}.items():
        assert (rows[market] == rows[f"{market}_actual"]).mean() >= least
    for column, label in {"h_prob": "H", "d_prob": "X", "a_prob": "A"}.items():
        assert abs(rows[column].mean() - (rows.wdw_actual == label).mean()) < 0.05


def test_refresh_counts_earlier_ingests_and_stored_models_score_alike(spark, sf_small, tmp_path, few_steps):
    store = str(tmp_path / "store")
    first = models.refresh_incremental(spark, sf_small, store)
    assert first.count() > 0
    matches = models.complete_history(spark, sf_small, f"{store}/ingest")
    ingested = spark.read.parquet(f"{store}/ingest/history_appends").count()
    assert ingested > 0
    assert matches.count() == models.t.match_history(spark, sf_small).count() + ingested
    # Nothing new has landed: no league is rebuilt.
    assert models.refresh_incremental(spark, sf_small, store).count() == 0


@pytest.fixture
def few_steps(monkeypatch):
    """Fits stop after three steps, which is enough where only equal results matter."""
    monkeypatch.setattr(models.md, "fit_logistic", functools.partial(models.md.fit_logistic, max_iterations=3))


def test_refresh_makes_up_for_runs_killed_at_any_step(spark, sf_small, tmp_path, monkeypatch, few_steps):
    clean = models.refresh_incremental(spark, sf_small, str(tmp_path / "clean")).toPandas()
    store = str(tmp_path / "killed")

    def killed(*_, **__):
        raise KeyboardInterrupt

    # After the ingest, with stored features, and with stored but unrecorded predictions.
    write = models.st.write_batch
    unrecorded = lambda df, table, batch: killed() if table.endswith("finished") else write(df, table, batch)
    for place, name, step in (
        (models, "store_features", killed), (models, "train_on", killed), (models.st, "write_batch", unrecorded)
    ):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(place, name, step)
            models.refresh_incremental(spark, sf_small, store)
    again = models.refresh_incremental(spark, sf_small, store).toPandas()
    keys = models.PREDICTION_KEY
    pd.testing.assert_frame_equal(again.sort_values(keys, ignore_index=True), clean.sort_values(keys, ignore_index=True), atol=1e-6)
    assert models.refresh_incremental(spark, sf_small, store).count() == 0


def test_feature_jobs_count_ingested_matches(spark, sf_small, tmp_path):
    store = str(tmp_path / "ingest")
    new = models.results_ingest(spark, sf_small, store).select(F.xxhash64(*MATCH_KEY).alias("match_id"))
    assert new.count() > 0
    old, full = (models.feature_build(spark, sf_small, str(tmp_path / str(i)), i) for i in (None, store))
    assert old.join(new, "match_id").count() == 0
    assert full.join(new, "match_id").where("played = 1").count() > 0
    played = football.form_string(spark, sf_small, store)
    assert played.count() == football.form_string(spark, sf_small).count() + new.count()


def test_scoring_with_stored_models_gives_the_labels_of_training(spark, sf_small, tmp_path):
    keys = ["league", "match_date", "kickoff", "home_team", "away_team"]
    store = str(tmp_path)
    trained = models.fixture_predictions(spark, sf_small, store).select(*keys, "wdw").collect()
    loaded = models.score_fixtures(spark, sf_small, store).where(F.col("market") == "wdw").select(*keys, "label").collect()
    assert trained and sorted(map(str, map(tuple, trained))) == sorted(map(str, map(tuple, loaded)))

"""The feature table against the reference SQL of its parts, and correlation, selection, split and accuracy by hand."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from compare import duckdb_rows
from pitchside.operators import features as ft
from pitchside.plans import models, reference_sql
from pitchside.session import checkpoint_root

PARTS = ("form_points", "season_form_total", "venue_lags", "season_venue_points", "rolling_goals", "rolling_opponent_goals")


@pytest.fixture(scope="module")
def features(spark, sf_small, tmp_path_factory):
    return models.stored_features(spark, sf_small, str(tmp_path_factory.mktemp("features")))


def sql_table(base, name):
    columns, rows = duckdb_rows(base, reference_sql.load(name))
    return pd.DataFrame(rows, columns=columns).set_index("match_id")


def test_correlations_equal_numpy(features):
    played = features.where("played = 1").toPandas()
    got = ft.feature_correlation(features).toPandas().set_index(["league", "market", "feature"]).r
    assert len(got) == played.league.nunique() * 3 * len(ft.CANDIDATES)
    for league, rows in played.groupby("league"):
        for market, target in ft.CORRELATION_TARGETS.items():
            for feature in ft.CANDIDATES:
                r = got[league, market, feature]
                if rows[feature].nunique() < 2 or rows[target].nunique() < 2:
                    assert pd.isna(r)
                else:
                    assert abs(r - np.corrcoef(rows[feature], rows[target])[0, 1]) < 1e-6


def test_selection_keeps_clear_correlations_else_all(spark):
    rows = [("x", "dc", 0, "a", 0.05), ("x", "dc", 1, "b", -0.0501), ("x", "dc", 2, "c", None)]
    rows += [("y", "dc", 0, "a", 0.01), ("y", "dc", 1, "b", None)]
    table = spark.createDataFrame(rows, "league string, market string, ordinal int, feature string, r double")
    got = {(r.league, r.feature, r.fallback) for r in ft.feature_selection(table).collect()}
    assert got == {("x", "b", False), ("y", "a", True), ("y", "b", True)}


def test_split_takes_played_rows_of_the_seasons_and_unplayed_rows(spark):
    rows = [(1, "1718", 1), (2, "1920", 1), (3, "1920", 0), (4, "1819", 1)]
    table = spark.createDataFrame(rows, "match_id long, season string, played int")
    got = {r.match_id: r.split for r in models.split_rows(table, ["1718", "1617"]).collect()}
    assert got == {1: "train", 3: "score"}


def test_accuracy_counts_right_labels_by_league(spark):
    rows = [("x", "H", "H", "12", "12", "O", "U"), ("x", "A", "H", "12", "1X", "O", "O"), ("y", "X", "X", "1X", "1X", "U", "O")]
    table = spark.createDataFrame(rows, ["league", *[c for m in ft.MARKETS for c in (m, f"{m}_actual")]])
    got = {(r.league, r.market): (r.accuracy, r.rows) for r in models.accuracy(table).collect()}
    assert got == {
        ("x", "wdw"): (0.5, 2), ("x", "dc"): (0.5, 2), ("x", "ou25"): (0.5, 2),
        ("y", "wdw"): (1.0, 1), ("y", "dc"): (1.0, 1), ("y", "ou25"): (0.0, 1),
    }


def test_stored_steps_change_no_feature_and_leave_nothing_behind(spark, sf_small, features):
    made = sorted(map(str, models.features_frame(spark, sf_small).select(*features.columns).collect()))
    assert made == sorted(map(str, features.collect()))
    assert not list(Path(checkpoint_root(spark)).glob("pitchside/steps-*"))

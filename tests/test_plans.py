"""Plan shape: no Python UDF, no cartesian product and no single-partition window on the hot paths, and
filters and column pruning reach the scans."""

import re

import pytest

from pitchside.operators import features
from pitchside.plans import football, models, results
from pitchside.sources import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [football.venue_lags, football.rolling_goals, football.upcoming_fixture_form,
     results.result_quarantine],
)
def test_no_python_or_cartesian_or_global_window(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "SinglePartition" not in text


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(football.next_weekday(spark, sf_small))
    assert "ReadSchema: struct<match_date:date>" in text


def _exchanges(df):
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobinPartitioning)", text))


def test_form_windows_shuffle_once_per_grouping(spark, sf_small):
    """De-duplication, the team partitioning (all lags and season sums share it) and the fold back to matches:
    three exchanges; the two season rolling means add one each."""
    assert _exchanges(football.venue_lags(spark, sf_small)) <= 3
    assert _exchanges(football.rolling_goals(spark, sf_small)) <= 5


def test_features_shuffle_wide_rows_twice_however_many_teams_there_are(spark):
    """Team rows, their fold and the means by away team are dealt out once each; team numbers too long to broadcast add their own."""
    match = "match_id long, league string, season string, match_date date, kickoff string, home_team string, away_team string"
    timeline = spark.createDataFrame([], f"{match}, home_goals int, away_goals int, result string, played int")
    numbers = spark.createDataFrame([], "league string, team string, team_id int")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for ranged in (False, True):
            assert plan_text(features.feature_table(timeline, numbers, ranged)).count("Exchange ") == 4
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_teams_are_dealt_out_over_more_parts_for_a_longer_history(spark, sf_small, monkeypatch):
    """Parts that Spark merges by the size of their shuffle files may not fit in memory when they are sorted."""
    monkeypatch.setattr(tables, "PART_BYTES", 200)
    text = plan_text(models.train_score_split(spark, sf_small))
    parts = [int(n) for n in re.findall(r"hashpartitioning\(league#\d+, \w*team#\d+, (\d+)\), REPARTITION_BY_NUM", text)]
    assert len(parts) == 3 and min(parts) > 8

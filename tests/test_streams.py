"""Stream jobs equal their batch counterparts, survive a restart, and replaying a batch changes nothing."""

import datetime as dt

from pyspark.sql import functions as F
from pitchside.operators import quotes as qt
from pitchside.operators import results as rs
from pitchside.plans import results
from pitchside.sources import tables as t
from pitchside.streaming import quotes as sq
from pitchside.streaming import results as sr

QUOTE_SCHEMA = ("quote_id long, venue string, snapshot_id long, captured_at timestamp, received_at timestamp, "
                "position long, event_name string, home_back string, away_back string, home_lay string, "
                "away_lay string")


def _quotes(spark):
    # Made-up polls: venue A is polled three times (the third arrives late with an older capture time),
    # venue B twice (its second poll is empty).
    t0 = dt.datetime(2019, 7, 1, 10)
    h = dt.timedelta(hours=1)
    rows = [
        (1, "A", 11, t0, t0, 0, "Ames vs Bell", "1/2", "6/4", None, None),
        (2, "A", 11, t0, t0, 1, "Cole vs Dunn", "2/1", "4/6", None, None),
        (3, "B", 21, t0, t0, 0, "Ames v Bell", "1.5", "2.6", "1.6", "2.7"),
        (4, "A", 12, t0 + 2 * h, t0 + 2 * h, 0, "Ames vs Bell", "4/7", "7/4", None, None),
        (5, "B", 22, t0 + 3 * h, t0 + 3 * h, 0, None, None, None, None, None),
        (6, "A", 13, t0 + h, t0 + 4 * h, 0, "Eade vs Finn", "1/1", "1/1", None, None),
    ]
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def test_snapshot_stream_equals_batch_and_survives_restart(spark, tmp_path):
    quotes = _quotes(spark)
    source, root, checkpoint = str(tmp_path / "src"), str(tmp_path / "root"), str(tmp_path / "ckpt")
    for ids in ([1, 2, 3], [4], [5, 6]):
        quotes.where(F.col("quote_id").isin(ids)).coalesce(1).write.mode("append").parquet(source)
        sq.run_quote_stream(spark, source, quotes.schema, root, checkpoint)
    streamed = sorted(r.quote_id for r in sq.current_snapshot_rows(spark, root, quotes.schema).collect())
    batch = sorted(r.quote_id for r in qt.latest_snapshot(quotes).collect())
    assert streamed == batch == [4]


def test_replaying_a_batch_changes_nothing(spark, tmp_path):
    quotes = _quotes(spark)
    root = str(tmp_path / "root")
    first, second = quotes.where("quote_id <= 3"), quotes.where("quote_id > 3")
    sq.apply_quote_batch(spark, first, 0, root)
    sq.apply_quote_batch(spark, second, 1, root)
    before = sorted(map(tuple, sq.latest(spark, f"{root}/state", quotes.schema).collect()), key=str)
    sq.apply_quote_batch(spark, second, 1, root)
    after = sorted(map(tuple, sq.latest(spark, f"{root}/state", quotes.schema).collect()), key=str)
    assert before == after


def _rates(spark):
    # Made-up commissions.
    rows = [("A", "bookmaker", 1.0, 1.0, 1.0, 1.0), ("B", "exchange", 0.95, 1.0, 0.95, 1.0)]
    return spark.createDataFrame(rows, "venue string, kind string, back_win double, back_lose double, lay_win double, lay_lose double")


def _sorted_alerts(*tables):
    return sorted((tuple(row) for table in tables for row in table.collect()), key=str)


def test_a_poll_past_its_turn_is_kept_as_late(spark, tmp_path):
    quotes, rates, root = _quotes(spark), _rates(spark), str(tmp_path)
    for i, ids in enumerate([[1, 2, 5], [3], [4, 6]]):
        sq.apply_quote_batch(spark, quotes.where(F.col("quote_id").isin(ids)), i, root, rates, -50.0, max_delay_minutes=60)
    assert sorted(r.quote_id for r in sq.late_rows(spark, root).collect()) == [3]
    # The current book takes late polls into account.
    assert [r.quote_id for r in sq.current_snapshot_rows(spark, root, quotes.schema).collect()] == [4]


def test_results_stream_equals_batch_ingest(spark, sf_small, tmp_path):
    lines = t.result_lines(spark, sf_small)
    source, root, checkpoint = str(tmp_path / "src"), str(tmp_path / "root"), str(tmp_path / "ckpt")
    files = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    half = len(files) // 2
    leagues, aliases, history = t.leagues(spark, sf_small), t.team_aliases(spark, sf_small), t.match_history(spark, sf_small)
    # Land whole files in two waves, newest files first, with a restart in between.
    for wave in (files[half:], files[:half]):
        lines.where(F.col("file_path").isin(wave)).repartition(2, "file_path").write.mode("append").parquet(source)
        sr.run_results_stream(spark, source, lines.schema, root, checkpoint, leagues, aliases, history)
    # The log holds the history's matches once, whatever the number of runs.
    assert spark.read.parquet(f"{root}/accepted").where("batch = -1").count() == rs.stored_match_keys(history, aliases).distinct().count()
    streamed = sorted(map(tuple, sr.appended_matches(spark, root).collect()), key=str)
    batch = sorted(map(tuple, results.results_ingest(spark, sf_small, store=str(tmp_path / "batch2")).collect()), key=str)
    assert streamed == batch


def test_a_match_seen_again_keeps_its_first_line(spark, tmp_path):
    root = str(tmp_path)
    schema = "line_id long, league string, season string, match_date date, home_team string, away_team string, home_goals int, away_goals int"
    day = dt.date(2019, 5, 4)
    line = lambda i, home, goals: (i, "L", "1819", day, home, "B", goals, 0)
    # Made-up lines; the history holds D against B.
    history = spark.createDataFrame([("L", day, " D", "B")], "league string, match_date date, home_team string, away_team string")
    aliases = spark.createDataFrame([], "league string, alias string, team string")
    sr.log_stored_matches(spark, root, spark.createDataFrame([], schema).schema, history, aliases)
    written = []
    for batch, lines in enumerate(([line(7, "A", 1), line(8, "D", 2)], [line(9, "A", 3), line(5, "C", 1)], [line(2, "A", 4)])):
        sr.st.write_batch(spark.createDataFrame(lines, schema), f"{root}/accepted", str(batch))
        log = spark.readStream.schema(schema).parquet(f"{root}/accepted")
        sr.first_lines(log).writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).foreachBatch(
            lambda df, i: written.append(sr.st.write_batch(df, f"{root}/appended_deltas", str(i)))
        ).start().awaitTermination()
    found = {r.home_team: r.home_goals for r in sr.appended_matches(spark, root).collect()}
    assert found == {"A": 4, "C": 1}
    # A batch writes the matches that it touches, and no others.
    assert [spark.read.parquet(p).count() for p in written] == [1, 2, 1]


def test_matches_seen_are_kept_on_disk(spark, sf_small, tmp_path):
    t = results.t
    lines, before = t.result_lines(spark, sf_small), spark.conf.get(sr.STATE_STORE)
    lines.limit(0).coalesce(1).write.parquet(str(tmp_path / "landing"))
    tables = t.leagues(spark, sf_small), t.team_aliases(spark, sf_small), t.match_history(spark, sf_small)
    sr.run_results_stream(spark, str(tmp_path / "landing"), lines.schema, str(tmp_path), str(tmp_path / "checkpoint"), *tables)
    assert sr.ROCKSDB in (tmp_path / "checkpoint/matches/offsets/0").read_text()
    assert spark.conf.get(sr.STATE_STORE) == before

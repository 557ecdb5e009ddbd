"""Small hand-built cases for the edge rules of prices, keys, dates, form codes, grids and pricing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchside.functions.dates import day_first_date, fixture_date, kickoff_date, kickoff_time, season_of_date
from pitchside.functions.form import form_code
from pitchside.functions.names import match_key
from pitchside.functions.odds import net_odds, round_half_away
from pitchside.operators import  quotes


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_net_odds(spark):
    got = one_column(spark, ["11/10", "2.1", " 2.1 ", "SUSP", "evs", "1.00", "5/0", "1/2", None, "1.01"], net_odds)
    want = [1.1, 1.1, 1.1, None, None, None, None, 0.5, None, 0.01]
    assert [None if g is None else round(g, 9) for g in got] == want


def test_match_key(spark):
    names = ["A. Smith vs J. Lee-Park", "Ames/Bell v Cole/Dunn", "SMITH VS LEE-PARK", "Alan Smith v Jun Lee-Park",
             "no separator here", "Lee-Park v Smith"]
    assert one_column(spark, names, match_key) == [
        "Smith v Park", "Bell v(+) Dunn", "Smith v Park", "Smith v Park", None, "Park v Smith",
    ]


def test_day_first_dates(spark):
    got = one_column(spark, ["01/08/17", "01/08/2017", "31/02/2019", " 01/08/2017", "2017-08-01"], day_first_date)
    assert got == [dt.date(2017, 8, 1), dt.date(2017, 8, 1), None, None, None]


def test_fixture_dates_and_seasons(spark):
    got = one_column(spark, ["2019-07-17 00:00:00", "18.07.2019", "2019-07-17", None], fixture_date)
    assert got == [dt.date(2019, 7, 17), dt.date(2019, 7, 18), None, None]
    df = spark.createDataFrame([(dt.date(2019, 7, 1),), (dt.date(2019, 6, 30),), (dt.date(2099, 8, 1),)], "d date")
    assert [r[0] for r in df.select(season_of_date("d")).collect()] == ["1920", "1819", "9900"]


def test_kickoff_text(spark):
    df = spark.createDataFrame([("01.08. 19:45", 2019), ("12.04. 19:00", 2019), ("Postp.", 2019)], "t string, s int")
    rows = df.select(kickoff_date("t", "s"), kickoff_time("t")).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2019, 8, 1), "19:45"), (dt.date(2020, 4, 12), "19:00"), (None, None)]


def test_form_codes(spark):
    got = one_column(spark, ["D", "DL", "LW", "WWWWW", "", "WWWWWW"], form_code)
    assert got == [0, 41, 202, 362, None, None]


def test_round_half_away(spark):
    df = spark.createDataFrame([(2.675,), (-0.05,), (0.25,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 1)).collect()] == [2.7, -0.1, 0.3]


def _book(spark, rows):
    schema = ("venue string, kind string, match_key string, home_odds string, away_odds string, home_net double, "
              "away_net double, home_lay_odds string, away_lay_odds string, home_lay_net double, away_lay_net double, "
              "back_win double, back_lose double, lay_win double, lay_lose double")
    return spark.createDataFrame(rows, schema)


def test_latest_snapshot_rules(spark):
    t = dt.datetime
    rows = [
        # venue A: snapshot 1 at 10:00, then a late snapshot 3 captured at 09:00 (ignored), then empty snapshot 2
        (1, "A", 1, t(2019, 7, 1, 10), t(2019, 7, 1, 10), 0, "X v Y"),
        (2, "A", 3, t(2019, 7, 1, 9), t(2019, 7, 1, 12), 0, "X v Y"),
        (3, "A", 2, t(2019, 7, 1, 11), t(2019, 7, 1, 11), 0, None),
        (4, "B", 5, t(2019, 7, 1, 10), t(2019, 7, 1, 10), 0, "X v Y"),
        (5, "B", 5, t(2019, 7, 1, 10), t(2019, 7, 1, 10), 1, "Q v R"),
    ]
    df = spark.createDataFrame(rows, "quote_id long, venue string, snapshot_id long, captured_at timestamp, "
                                     "received_at timestamp, position long, event_name string")
    assert sorted(r.quote_id for r in quotes.latest_snapshot(df).collect()) == [4, 5]
    as_of = quotes.latest_snapshot(df, as_of="2019-07-01 10:30:00").collect()
    assert sorted(r.quote_id for r in as_of) == [1, 4, 5]
    # Snapshots captured more than 20 minutes before as_of are stale and drop out.
    fresh = quotes.latest_snapshot(df, as_of="2019-07-01 10:30:00", max_age_minutes=20).collect()
    assert fresh == []
    recent = quotes.latest_snapshot(df, as_of="2019-07-01 10:30:00", max_age_minutes=45).collect()
    assert sorted(r.quote_id for r in recent) == [1, 4, 5]


@pytest.mark.parametrize("venue", ["KT"])
def test_unlisted_venue_drops_out(spark, venue):
    q = spark.createDataFrame([(1, venue), (2, "B3")], "quote_id long, venue string")
    rates = spark.createDataFrame([("B3", "bookmaker", 1.0, 1.0, 1.0, 1.0)],
                                  "venue string, kind string, back_win double, back_lose double, lay_win double, lay_lose double")
    assert [r.quote_id for r in quotes.commission_attach(q, rates).collect()] == [2]


def test_result_line_checks_in_order(spark):
    from pitchside.operators import results

    # Made-up landed file for the test: one line per rejection reason, plus one good line.
    path = "landing/results/test_league/1819/batch-0.csv"
    lines = [
        (1, path, 1, "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR"),
        (2, path, 2, "TL1,01/08/2018,Ames,Bell,1,0,H"),
        (3, path, 3, "TL1,01/08/2018,Ames,Bell,1"),
        (4, path, 4, "TL1,01/08/2018, ,Bell,1,0,H"),
        (5, path, 5, "XX9,01/08/2018,Ames,Bell,1,0,H"),
        (6, path, 6, "TL1,31/02/2019,Ames,Bell,1,0,H"),
        (7, path, 7, "TL1,02/08/18,Ames,Bell,?,0,H"),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_path string, line_no int, line string")
    leagues = spark.createDataFrame([("test_league", "TL1")], "league string, division_code string")
    got = {r.line_id: r.reason for r in results.check_lines(df, leagues).collect()}
    assert got == {2: None, 3: "field_count", 4: "empty_field", 5: "division", 6: "date", 7: "goals"}


def test_form_code_equals_sorted_rank_of_all_strings(spark):
    from itertools import product

    every = sorted("".join(p) for n in range(1, 6) for p in product("DLW", repeat=n))
    assert len(every) == 363
    got = one_column(spark, every, form_code)
    assert got == list(range(363))

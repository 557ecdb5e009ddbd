"""Bets settled by hand, and price runs that cross the stretches they are searched in."""

import datetime as dt
from pitchside.operators.price_history import price_history


def test_price_runs_do_not_depend_on_the_search_stretch(spark, odd_dir):
    quotes = spark.read.parquet(f"{odd_dir}/odds_quotes.parquet")
    found = [sorted(map(str, price_history(quotes, stretch).collect())) for stretch in (2, 5, 1024)]
    assert found[0] == found[1] == found[2]


def test_a_price_lasts_until_the_poll_after_its_run(spark):
    # Made-up polls of one venue: a price twice, another once, the first again, then no event at all.
    at = lambda i: dt.datetime(2019, 7, 1, i)
    rows = [(i, "A", 10 - i, at(i), 0, "Ames v Bell", p, "2", None, None) for i, p in enumerate([" 3 ", "3", "4", "3"])]
    rows.append((9, "A", 1, at(9), 0, None, None, None, None, None))
    quotes = spark.createDataFrame(rows, "quote_id long, venue string, snapshot_id long, captured_at timestamp, position long, event_name string, home_back string, away_back string, home_lay string, away_lay string")
    found = sorted((r.first_snapshot, r.valid_from, r.valid_to, r.snapshots, r.home_back) for r in price_history(quotes).collect())
    assert found == [(7, at(3), at(9), 1, "3"), (8, at(2), at(3), 1, "4"), (10, at(0), at(2), 2, "3")]

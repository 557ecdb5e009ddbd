"""Quote tables: match keys, de-duplication, the current snapshot per venue and commissions.

``odds_quotes`` holds one row per listed event per venue poll (snapshot). A poll that listed nothing is one
marker row with a null ``event_name``; a failed poll leaves no rows at all, so the venue's previous snapshot
stays current. Snapshots may arrive late; the current one is the latest by capture time, not by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.names import has_separator, match_key
from pitchside.functions.odds import decimal_value, fraction_value, net_odds, price_text
from pitchside.operators.history import earliest_per_key
from pitchside.sources.tables import dimension

SIDES = ("home", "away")


def with_match_key(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("event_name").isNotNull()).withColumn("match_key", match_key("event_name"))


def quote_dedupe(quotes: DataFrame) -> DataFrame:
    """The first quote (smallest position) per (snapshot, match key); rows without a key are left out."""
    keyed = with_match_key(quotes).where(F.col("match_key").isNotNull())
    cols = keyed.select("quote_id", "snapshot_id", "match_key", "position")
    return earliest_per_key(cols, ["snapshot_id", "match_key"], ["position", "quote_id"]).select(
        "quote_id", "snapshot_id", "match_key"
    )


def snapshots(quotes: DataFrame) -> DataFrame:
    """One row per venue poll with its capture and arrival time."""
    return quotes.groupBy("venue", "snapshot_id").agg(
        F.max("captured_at").alias("captured_at"), F.min("received_at").alias("received_at")
    )


def latest_snapshot(quotes: DataFrame, as_of=None, max_age_minutes: int | None = None) -> DataFrame:
    """Rows of each venue's current snapshot: greatest ``captured_at``, ties by greatest ``snapshot_id``.

    Marker rows of empty snapshots take part in choosing the snapshot but are not returned. With ``as_of``
    only rows received by then are seen. A failed poll leaves the previous snapshot current indefinitely;
    with ``max_age_minutes`` (and ``as_of``) a venue whose current snapshot was captured longer ago than that
    drops out instead of offering stale prices. The per-venue choice is an aggregate (map-side combined)
    joined back on (venue, snapshot_id); it has one row per venue.
    """
    seen = quotes if as_of is None else quotes.where(F.col("received_at") <= F.lit(as_of).cast("timestamp"))
    current = latest_snapshot_rows(seen).where(F.col("event_name").isNotNull())
    if max_age_minutes is not None and as_of is not None:
        oldest = F.lit(as_of).cast("timestamp") - F.make_dt_interval(mins=F.lit(max_age_minutes))
        current = current.where(F.col("captured_at") >= oldest)
    return current


def latest_snapshot_rows(quotes: DataFrame) -> DataFrame:
    """All rows of each venue's current snapshot, empty-snapshot markers included."""
    current = quotes.groupBy("venue").agg(
        F.max(F.struct("captured_at", "snapshot_id")).getField("snapshot_id").alias("snapshot_id")
    )
    # One row per venue, so the quotes stay where they are.
    return quotes.join(F.broadcast(current), ["venue", "snapshot_id"], "left_semi")


def commission_attach(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Quotes of venues listed in ``rates`` with the venue's kind and four commission multipliers."""
    r = dimension(rates.select("venue", "kind", "back_win", "back_lose", "lay_win", "lay_lose"))
    return quotes.join(r, "venue", "inner")


def priced(quotes: DataFrame) -> DataFrame:
    """Trimmed price texts and net odds of the back and lay prices."""
    cols = {}
    for side in SIDES:
        cols[f"{side}_odds"] = price_text(f"{side}_back")
        cols[f"{side}_net"] = net_odds(f"{side}_back")
        cols[f"{side}_lay_odds"] = price_text(f"{side}_lay")
        cols[f"{side}_lay_net"] = net_odds(f"{side}_lay")
    return quotes.withColumns(cols)


def book_rows(quotes: DataFrame, rates: DataFrame, keys: tuple[str, ...] = ("snapshot_id",)) -> DataFrame:
    """Readable, keyed quotes of listed venues; the smallest position per (``keys``, venue, match key)."""
    keyed = priced(with_match_key(commission_attach(quotes, rates)))
    keyed = keyed.where(F.col("match_key").isNotNull() & F.col("home_net").isNotNull() & F.col("away_net").isNotNull())
    key = list(dict.fromkeys([*keys, "venue", "match_key"]))
    return earliest_per_key(keyed, key, ["position", "quote_id"])


def current_book(quotes: DataFrame, rates: DataFrame, as_of=None) -> DataFrame:
    """The book the arbitrage tables are priced on: each listed venue's current snapshot, readable rows,
    first quote per venue and match key."""
    listed = quotes.join(dimension(rates.select("venue")), "venue", "left_semi")
    return book_rows(latest_snapshot(listed, as_of), rates)


def quote_rejects(quotes: DataFrame) -> DataFrame:
    """Quotes set aside: 'name' without a separator, else the first unreadable back price (home first)."""
    q = quotes.where(F.col("event_name").isNotNull())
    reason = (
        F.when(~has_separator("event_name"), "name")
        .when(net_odds("home_back").isNull(), "home_back")
        .when(net_odds("away_back").isNull(), "away_back")
    )
    return q.select("quote_id", "venue", reason.alias("reason")).where(F.col("reason").isNotNull())


def net_odds_table(quotes: DataFrame) -> DataFrame:
    q = quotes.where(F.col("event_name").isNotNull())
    return q.select(
        "quote_id",
        net_odds("home_back").alias("home_net"),
        net_odds("away_back").alias("away_net"),
        net_odds("home_lay").alias("home_lay_net"),
        net_odds("away_lay").alias("away_lay_net"),
    )


def display_odds(quotes: DataFrame) -> DataFrame:
    """Distinct fractional back prices with their two-decimal value and decimal odds."""
    from pitchside.functions.odds import round_half_away

    prices = quotes.select(F.explode(F.array(price_text("home_back"), price_text("away_back"))).alias("price"))
    fractions = prices.where(fraction_value("price").isNotNull()).distinct()
    value = round_half_away(fraction_value("price"), 2)
    return fractions.select("price", value.alias("fraction_value"), (F.lit(1.0) + value).alias("decimal_odds"))


__all__ = [
    "with_match_key", "quote_dedupe", "snapshots", "latest_snapshot", "latest_snapshot_rows", "commission_attach", "priced",
    "book_rows", "current_book", "quote_rejects", "net_odds_table", "display_odds", "decimal_value",
]

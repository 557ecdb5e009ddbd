"""The log of venue polls as a history of prices: for how long each venue offered a match at the same prices.

A venue's polls are numbered by capture time. A match's quotes in consecutive polls at equal prices form one run. Runs are first
found within stretches of ``STRETCH`` polls and then joined across their borders, where at most two runs of a match are left
for each stretch, so a match quoted in every poll is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators import quotes as qt
from pitchside.operators.history import earliest_per_key
from pitchside.operators.ranking import Key, global_rank

PRICES = ["home_back", "away_back", "home_lay", "away_lay"]
STRETCH = 1024


def _runs(rows: DataFrame, within: list[str]) -> DataFrame:
    """Join rows (``first`` to ``last`` poll) that follow each other at equal prices; ``within`` bounds the search."""
    order = Window.partitionBy(*within).orderBy("first")
    prices = F.struct(*PRICES)
    follows = (F.lag("last").over(order) + 1 == F.col("first")) & F.lag(prices).over(order).eqNullSafe(prices)
    numbered = rows.withColumn("_new", (~F.coalesce(follows, F.lit(False))).cast("int")).withColumn("_run", F.sum("_new").over(order))
    ends = [F.min("first").alias("first"), F.max("last").alias("last"), *[F.first(c).alias(c) for c in PRICES]]
    return numbered.groupBy(*within, "_run").agg(*ends).drop("_run")


def price_history(quotes: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per venue, match and longest unbroken run of the venue's polls with the same four prices.

    ``valid_from`` is the time of the run's first poll, ``valid_to`` that of the venue's next poll after the run. Order of
    arrival plays no part: a late poll takes its place by capture time.
    """
    polls = quotes.groupBy("venue", "snapshot_id").agg(F.max("captured_at").alias("at"))
    polls = global_rank(polls, [Key("venue"), Key("at"), Key("snapshot_id")], name="poll").select("venue", "snapshot_id", "at", "poll")
    keyed = qt.with_match_key(quotes).where(F.col("match_key").isNotNull())
    prices = keyed.select("venue", "snapshot_id", "match_key", "position", "quote_id", *[F.trim(c).alias(c) for c in PRICES])
    listed = earliest_per_key(prices, ["venue", "snapshot_id", "match_key"], ["position", "quote_id"]).join(polls, ["venue", "snapshot_id"])
    part = lambda c: F.floor(F.col(c) / stretch)
    rows = listed.select("venue", "match_key", F.col("poll").alias("first"), F.col("poll").alias("last"), *PRICES)
    runs = _runs(rows.withColumn("part", part("first")), ["venue", "match_key", "part"]).drop("part")
    at_border = (F.col("first") % stretch == 0) | ((F.col("last") + 1) % stretch == 0)
    joined = _runs(runs.where(at_border), ["venue", "match_key"]).unionByName(runs.where(~at_border))
    opened = polls.select("venue", F.col("poll").alias("first"), F.col("snapshot_id").alias("first_snapshot"), F.col("at").alias("valid_from"))
    closed = polls.select("venue", (F.col("poll") - 1).alias("last"), F.col("at").alias("valid_to"))
    return joined.join(opened, ["venue", "first"]).join(closed, ["venue", "last"], "left").select(
        "venue", "match_key", "first_snapshot", "valid_from", "valid_to", (F.col("last") - F.col("first") + 1).alias("snapshots"), *PRICES
    )

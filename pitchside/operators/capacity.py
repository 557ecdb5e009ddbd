"""How much money an exchange's order book takes before laying there no longer pays for a back bet elsewhere.

Backing a player at one venue and laying the same player at the exchange pays while the lay price is low enough. An order book
offers each price for a limited size only, so the profit of an opportunity is that of all its paying levels together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators import quotes as qt
from pitchside.operators.ranking import Key, global_rank

EXCHANGE = "BX"
LEAST_EARNING = 1e-9
SLOT = 8


def polls_to_compare(polls: DataFrame, exchange: str = EXCHANGE) -> DataFrame:
    """For each poll of the exchange (``lay_snapshot``) the last poll of every venue up to then, its own included.

    ``polls`` has ``venue, snapshot_id, captured_at``; polls follow each other by time, then id. A poll counts until its venue's
    next one; both are found by their rank, and spans meet the exchange's polls in slots of ``SLOT`` ranks.
    """
    ranked = global_rank(polls, [Key("captured_at"), Key("snapshot_id")], name="seq")
    placed = global_rank(ranked, [Key("venue"), Key("seq")], name="place").select("venue", "snapshot_id", "seq", "place")
    following = placed.select("venue", F.col("seq").alias("next_seq"), (F.col("place") - 1).alias("place"))
    last = placed.agg(F.max("seq").alias("last"))
    slot = lambda c: F.floor(c / SLOT)
    spans = placed.join(following, ["venue", "place"], "left").join(F.broadcast(last)).withColumn(
        "until", F.coalesce(F.col("next_seq") - 1, F.col("last"))
    ).select("venue", "snapshot_id", "seq", "until", F.explode(F.sequence(slot(F.col("seq")), slot(F.col("until")))).alias("slot"))
    asked = placed.where(F.col("venue") == exchange).select(F.col("snapshot_id").alias("lay_snapshot"), F.col("seq").alias("at"), slot(F.col("seq")).alias("slot"))
    return spans.join(asked, "slot").where("at between seq and until").select("lay_snapshot", "venue", "snapshot_id")


def lay_capacity(quotes: DataFrame, levels: DataFrame, rates: DataFrame, exchange: str = EXCHANGE) -> DataFrame:
    """One row per poll of the exchange, match, side and back venue with a level that pays: the number of paying levels, what
    can be laid on them, the back stakes that cover it and the profit."""
    polls = quotes.groupBy("venue", "snapshot_id").agg(F.max("captured_at").alias("captured_at"))
    book = qt.book_rows(quotes, rates)
    laid = book.where(F.col("venue") == exchange).select(
        F.col("snapshot_id").alias("lay_snapshot"), "position", "match_key", F.col("lay_win").alias("lw"), F.col("lay_lose").alias("ll")
    ).join(levels.withColumnRenamed("snapshot_id", "lay_snapshot"), ["lay_snapshot", "position"]).where(F.size("levels") > 0)
    sides = [F.struct(F.lit(x).alias("side"), F.col(f"{x}_net").alias("net")) for x in qt.SIDES]
    backed = book.join(polls_to_compare(polls, exchange), ["venue", "snapshot_id"]).select(
        "lay_snapshot", "match_key", F.col("venue").alias("back_venue"), "back_win", "back_lose", F.inline(F.array(*sides))
    )
    pairs = backed.join(laid, ["lay_snapshot", "match_key", "side"])
    stake = lambda x: (F.col("lw") + (x["price"] - 1) * F.col("ll")) / (F.col("back_lose") + F.col("net") * F.col("back_win"))
    staked = F.transform("levels", lambda x: F.struct(x["size"].alias("size"), stake(x).alias("r")))
    earning = lambda x: F.col("lw") - x["r"] * F.col("back_lose")
    paying = pairs.withColumn("levels", staked).withColumn("levels", F.filter("levels", lambda x: earning(x) > LEAST_EARNING))
    total = lambda value: F.aggregate("levels", F.lit(0.0), lambda sum, x: sum + value(x))
    return paying.where(F.size("levels") > 0).select(
        F.col("lay_snapshot").alias("snapshot_id"), "match_key", "side", "back_venue", F.size("levels").alias("levels"),
        total(lambda x: x["size"]).alias("lay_stake"), total(lambda x: x["size"] * x["r"]).alias("back_stake"),
        total(lambda x: x["size"] * earning(x)).alias("profit"),
    )

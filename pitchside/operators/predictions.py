"""Per-market prediction writes folded into the wide predictions table.

Each write sets one market's label for one fixture; later runs overwrite earlier ones, and exact repeats carry
a new id. The latest write of a market wins by ``(written_at, write_id)``. Folding is a ``max`` over a struct led
by that stamp, one per market, in a single ``groupBy`` on the fixture key: partial aggregation keeps one
candidate per key and task before the shuffle, however many writes a fixture has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.ranking import Key, global_rank

FIXTURE_KEY = ["league", "match_date", "kickoff", "home_team", "away_team"]
MARKETS = ("wdw", "dc", "ou25")
PROBS = ("h_prob", "d_prob", "a_prob")
WIDE_COLUMNS = [*FIXTURE_KEY, *MARKETS, *PROBS]


def _latest(market: str) -> F.Column:
    fields = [F.col("written_at"), F.col("write_id"), F.col("label")]
    if market == "wdw":
        fields += [F.col(p) for p in PROBS]
    return F.max(F.when(F.col("market") == market, F.struct(*fields))).alias(f"_{market}")


def latest_per_market(writes: DataFrame) -> DataFrame:
    """One row per fixture with, per market, the latest write as a struct ``_<market>`` (NULL if never)."""
    return writes.groupBy(*FIXTURE_KEY).agg(*[_latest(m) for m in MARKETS])


def stamped_wide(latest: DataFrame) -> DataFrame:
    """Wide labels and probabilities plus each market's stamp (``<market>_at``, ``<market>_id``), which a
    later merge compares to keep the newer value."""
    cols = [*FIXTURE_KEY]
    for m in MARKETS:
        cols += [
            F.col(f"_{m}.label").alias(m),
            F.col(f"_{m}.written_at").alias(f"{m}_at"),
            F.col(f"_{m}.write_id").alias(f"{m}_id"),
        ]
    cols += [F.col(f"_wdw.{p}").alias(p) for p in PROBS]
    return latest.select(*cols)


def prediction_pivot(writes: DataFrame) -> DataFrame:
    return stamped_wide(latest_per_market(writes)).select(*WIDE_COLUMNS)


def newest(stamped: DataFrame) -> DataFrame:
    """One row per fixture of any number of stamped ones: each market keeps the value with the newest stamp. Adding the
    same rows again changes nothing, whatever their order."""
    best = [F.max(_market_struct(m)).alias(f"_{m}") for m in MARKETS]
    merged = stamped.groupBy(*FIXTURE_KEY).agg(*best)
    cols = [*FIXTURE_KEY]
    for m in MARKETS:
        cols += [
            F.col(f"_{m}.label").alias(m),
            F.col(f"_{m}.at").alias(f"{m}_at"),
            F.col(f"_{m}.id").alias(f"{m}_id"),
        ]
    cols += [F.col(f"_wdw.{p}").alias(p) for p in PROBS]
    return merged.select(*cols)


def _market_struct(m: str) -> F.Column:
    """A market's value as a struct led by its stamp, so ``max`` picks the newest write; NULL when the
    market was never written, so any write wins over it."""
    probs = [F.col(p) if m == "wdw" else F.lit(None).cast("double") for p in PROBS]
    value = F.struct(
        F.col(f"{m}_at").alias("at"),
        F.col(f"{m}_id").alias("id"),
        F.col(m).alias("label"),
        *[c.alias(p) for c, p in zip(probs, PROBS)],
    )
    return F.when(F.col(f"{m}_at").isNotNull(), value)


def market_exports(writes: DataFrame) -> DataFrame:
    """Per market, the fixtures written for it with their latest label, ranked by date, time and league
    (ties by teams) within the market."""
    latest = latest_per_market(writes)
    rows = None
    for m in MARKETS:
        part = latest.where(F.col(f"_{m}").isNotNull()).select(
            F.lit(m).alias("market"), *FIXTURE_KEY, F.col(f"_{m}.label").alias("label")
        )
        rows = part if rows is None else rows.unionByName(part)
    keys = [Key(c) for c in ("market", "match_date", "kickoff", "league", "home_team", "away_team")]
    ranked = global_rank(rows, keys, name="_pos")
    first = ranked.groupBy("market").agg(F.min("_pos").alias("_first"))
    return ranked.join(F.broadcast(first), "market").select(
        "market",
        (F.col("_pos") - F.col("_first") + 1).cast("int").alias("rank"),
        "match_date", "kickoff", "home_team", "away_team", "label", "league",
    )

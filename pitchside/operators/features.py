"""The league feature table and correlation-based feature selection.

The feature table has one row per played match and upcoming fixture that passes the warm-up rule, with the
51 candidate model inputs (two team numbers, the season's start year and 48 form values), the market targets
of played rows, and the identity of the match. It is computed on the timeline of history and fixtures, so a
fixture's features count earlier fixtures as 0-0 draws.

Correlations come from one pass over the matches: each task computes the co-moments of every candidate with all three targets
as matrix products, one row of them per batch and league, and these are merged. A constant column has zero variance and gets a NULL
correlation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators import form

LAGS = range(1, 6)
MARKETS = ("wdw", "dc", "ou25")
SELECTION_THRESHOLD = 0.05
# Target each market is correlated with: the signed result (home 3, draw 0, away -3), away win, over 2.5.
CORRELATION_TARGETS = {"wdw": "wdw_signed", "dc": "dc", "ou25": "ou25"}


def _candidates() -> list[tuple[str, str]]:
    """The 51 candidate inputs in their fixed column order, as (name, column of the folded form)."""
    cols = [("home_id", "home_id"), ("away_id", "away_id"), ("season_start", "season_start")]
    for side, p in (("home", "h"), ("away", "a")):
        for k in LAGS:
            cols.append((f"{p}trend" if k == 1 else f"{p}trend{k}", f"{side}_trend_{k}"))
    cols += [("hpoint", "home_season_point"), ("apoint", "away_season_point")]
    for s in LAGS:
        cols += [
            (f"hlm_{s}", f"home_lm_{s}"),
            (f"alm_{s}", f"away_lm_{s}"),
            (f"aag_{s}", f"away_ag_{s}"),
            (f"hag_{s}", f"home_ag_{s}"),
            (f"hsc_{s}", f"home_sc_{s}"),
            (f"asc_{s}", f"away_sc_{s}"),
        ]
    cols += [
        ("acum", "away_season_cum"),
        ("hcum", "home_season_cum"),
        ("aag", "aag"),
        ("hag", "hag"),
        ("aagc", "aagc"),
        ("hagc", "hagc"),
    ]
    return cols


CANDIDATES = [name for name, _ in _candidates()]
# What the feature table takes from each team's windows.
WINDOWS = ["venue_before", "season_point", "season_cum", "goals_for", *[f"trend_{k}" for k in LAGS], *[f"{x}_{s}" for s in LAGS for x in ("lm", "ag")]]


def fold_windows(windows: DataFrame, extra: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """Both sides' window values per match or fixture, plus each side's goals (for the targets) and ``extra`` columns.

    The rows are dealt out by home team, as the rolling means that follow need them, so folding and means share one shuffle.
    """
    cols = [*WINDOWS, *extra]
    folded = form.fold_sides(form.dealt_out(windows, partitions, "league", "home_team"), cols, prefixes=("home_", "away_"))
    # Whether a side scored follows from its goals, and need not be shuffled.
    scored = {f"{side}_sc_{s}": (F.col(f"{side}_ag_{s}") > 0).cast("int") for side in ("home", "away") for s in LAGS}
    return folded.withColumns(scored)


def feature_table(
    timeline: DataFrame, team_ids: DataFrame, ranged: bool = False, partitions: int | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Warm-up-qualified timeline rows with the candidate features and, for played rows, the targets.

    ``ranged`` deals them out by ranges of league and away team, for a table partitioned by league. ``partitions`` fixes the number
    of parts that teams are dealt out over. With ``store`` (see ``session.stored_steps``), every step starts from stored rows.
    """
    windows = form.team_windows(form.team_perspective(timeline), partitions)
    # Windowed rows already lie by team, so only the team numbers are shuffled for this join, however many teams there are.
    numbered = windows.join(team_ids.select(*form.TEAM, F.col("team_id").alias("id")), form.TEAM, "left")
    # A match needs both of its sides, so rows of a side without enough earlier games need not be shuffled.
    counted = numbered.where(F.col("venue_before") >= form.WARMUP_GAMES)
    if store:
        counted = store(counted.select(*form.MATCH_ID_COLUMNS, "venue", "id", *WINDOWS))
    qualified = fold_windows(counted, ("id",), partitions).where(form.qualifies())
    return model_inputs(form.rolling_means(qualified, ranged, partitions, store))


def with_team_numbers(rolled: DataFrame, team_ids: DataFrame) -> DataFrame:
    """Matches with both sides' team numbers as ``home_id`` and ``away_id``, NULL for a team without one."""
    home_ids = team_ids.select("league", F.col("team").alias("home_team"), F.col("team_id").alias("home_id"))
    away_ids = team_ids.select("league", F.col("team").alias("away_team"), F.col("team_id").alias("away_id"))
    return rolled.join(home_ids, ["league", "home_team"], "left").join(away_ids, ["league", "away_team"], "left")


def model_inputs(rolled: DataFrame) -> DataFrame:
    """The feature table's columns, from qualified matches with all their window values and team numbers."""
    coded = rolled.withColumn("season_start", (F.lit(2000) + F.substring("season", 1, 2).cast("int")))
    hg, ag = F.col("home_goals_for"), F.col("away_goals_for")
    played = F.col("played") == 1
    targets = [
        F.when(played, F.when(hg > ag, 3).when(hg == ag, 0).otherwise(-3)).alias("wdw_signed"),
        F.when(played, F.when(hg > ag, 2).when(hg == ag, 0).otherwise(1)).alias("wdw_class"),
        F.when(played, (ag > hg).cast("int")).alias("dc"),
        F.when(played, ((hg + ag) >= 3).cast("int")).alias("ou25"),
        F.when(played, ((hg > 0) & (ag > 0)).cast("int")).alias("btts"),
    ]
    feats = [F.coalesce(F.col(src), F.lit(0)).cast("double").alias(name) for name, src in _candidates()]
    return coded.select(
        "league", "match_id", "season", "match_date", "kickoff", "home_team", "away_team", "played",
        *targets, *feats,
    )


def feature_correlation(features: DataFrame) -> DataFrame:
    """Pearson r of every candidate with each market's target, per league, over played rows."""
    targets = list(CORRELATION_TARGETS.values())
    played = features.where(F.col("played") == 1).select("league", *CANDIDATES, *targets)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for league, rows in pdf.groupby("league", sort=False):
                x, y = rows[CANDIDATES].to_numpy(dtype=float), rows[targets].to_numpy(dtype=float)
                mean_x, mean_y = x.mean(axis=0), y.mean(axis=0)
                x, y = x - mean_x, y - mean_y
                parts = (mean_x, mean_y, (x**2).sum(axis=0), (y**2).sum(axis=0), (x.T @ y).ravel())
                yield pd.DataFrame({"league": [league], "n": [len(rows)], "moments": [np.concatenate(parts).tolist()]})

    def merged(pdf: pd.DataFrame) -> pd.DataFrame:
        n, nx, ny = pdf["n"].to_numpy(dtype=float)[:, None], len(CANDIDATES), len(targets)
        mean_x, mean_y, sxx, syy, sxy = np.split(np.stack(pdf["moments"].to_numpy()), np.cumsum([nx, ny, nx, ny]), axis=1)
        # What the batches' own means hide comes back through their distance from the common mean.
        off_x, off_y = (m - (n * m).sum(axis=0) / n.sum() for m in (mean_x, mean_y))
        sxx, syy = sxx.sum(axis=0) + (n * off_x**2).sum(axis=0), syy.sum(axis=0) + (n * off_y**2).sum(axis=0)
        sxy = sxy.sum(axis=0).reshape(nx, ny) + (n * off_x).T @ off_y
        # A constant column may differ from its mean by rounding.
        sxx = np.where(sxx > 1e-24 * (n * mean_x**2).sum(axis=0), sxx, 0)
        scale = np.sqrt(np.outer(sxx, syy))
        r = np.where(scale > 0, sxy / np.where(scale > 0, scale, 1), np.nan)
        return pd.DataFrame({
            "league": pdf["league"].iloc[0], "market": np.tile(list(CORRELATION_TARGETS), nx), "ordinal": np.repeat(np.arange(nx), ny),
            "feature": np.repeat(CANDIDATES, ny), "r": r.ravel(),
        })

    # One row per Arrow batch and league is left to merge.
    partial = played.mapInPandas(sums, "league string, n long, moments array<double>")
    found = partial.groupBy("league").applyInPandas(merged, "league string, market string, ordinal int, feature string, r double")
    return found.withColumn("r", F.nanvl("r", F.lit(None).cast("double")))


def feature_selection(correlations: DataFrame, threshold: float = SELECTION_THRESHOLD) -> DataFrame:
    """Per league and market the candidates with ``|r| > threshold``, in column order; when none passes,
    all candidates. Each (league, market) group has one row per candidate, so the window is bounded."""
    passes = F.coalesce(F.abs(F.col("r")) > F.lit(threshold), F.lit(False))
    any_pass = F.max(passes.cast("int")).over(Window.partitionBy("league", "market"))
    return (
        correlations.withColumn("_any", any_pass)
        .where(passes | (F.col("_any") == 0))
        .select("league", "market", "ordinal", "feature", "r", (F.col("_any") == 0).alias("fallback"))
    )

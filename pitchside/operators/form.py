"""Team form features as window functions.

A match becomes two team rows (``team_perspective``). All per-team sequences are windows over that long
table, partitioned by ``(league, team)`` once: the all-venue window, the same-venue window
``(league, team, venue)`` and the season-venue window ``(league, team, venue, season)`` are all satisfied by
the one hash partitioning on ``(league, team)``, so they cost one exchange and a few sorts. The rows are then
folded back to one per match, and the season rolling means, which only count warm-up-qualified matches, run
over ``(league, home_team, season)`` and ``(league, away_team, season)``.

Order inside a team is ``TEAM_ORDER``: played matches first by ``(match_date, match_id)``, then fixtures by
``(match_date, kickoff, home_team, away_team)``. A team may play twice on one date, so ``match_id`` breaks ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.form import form_code, last_result_code, outcome_points

TEAM = ["league", "team"]
TEAM_ORDER = ["unplayed", "match_date", "match_id", "kickoff", "home_team", "away_team"]
MATCH_ID_COLUMNS = ["played", "match_id", "league", "season", "match_date", "kickoff", "home_team", "away_team"]
LAGS = range(1, 6)
WARMUP_GAMES = 5
ROLLING_ROWS = 5


def _ordered(*partition):
    return Window.partitionBy(*partition).orderBy(*TEAM_ORDER)


def goal_flags(matches: DataFrame) -> DataFrame:
    """btts, home_scored, away_scored and over25 (three or more goals) as 0/1 integers."""
    hg, ag = F.col("home_goals"), F.col("away_goals")
    return matches.select(
        "match_id",
        ((hg > 0) & (ag > 0)).cast("int").alias("btts"),
        (hg > 0).cast("int").alias("home_scored"),
        (ag > 0).cast("int").alias("away_scored"),
        ((hg + ag) >= 3).cast("int").alias("over25"),
    )


def match_points(matches: DataFrame) -> DataFrame:
    r = F.col("result")
    return matches.select(
        "match_id",
        F.when(r == "H", 3).when(r == "D", 1).otherwise(0).alias("home_points"),
        F.when(r == "A", 3).when(r == "D", 1).otherwise(0).alias("away_points"),
    )


def team_perspective(matches: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match, one per team, in one scan: venue 'H'/'A', opponent, goals for/against, W/D/L.

    ``extra`` names per-side statistics given as ``home_<x>``/``away_<x>``; each side gets its own as ``<x>``.
    Identity columns of the match (``MATCH_ID_COLUMNS`` present in the input) ride along for regrouping.
    """
    ident = [c for c in MATCH_ID_COLUMNS if c in matches.columns]

    def side(venue: str, us: str, them: str):
        fields = [
            F.lit(venue).alias("venue"),
            F.col(f"{us}_team").alias("team"),
            F.col(f"{them}_team").alias("opponent"),
            F.col(f"{us}_goals").alias("goals_for"),
            F.col(f"{them}_goals").alias("goals_against"),
        ] + [F.col(f"{us}_{x}").alias(x) for x in extra]
        return F.struct(*fields)

    long = matches.select(*ident, F.inline(F.array(side("H", "home", "away"), side("A", "away", "home"))))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return long.withColumn("outcome", F.when(gf > ga, "W").when(gf == ga, "D").otherwise("L"))


def _with_order(long: DataFrame) -> DataFrame:
    out = long
    if "played" not in out.columns:
        out = out.withColumn("played", F.lit(1))
    for c in ("kickoff", "match_id"):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string" if c == "kickoff" else "bigint"))
    return out.withColumn("unplayed", 1 - F.col("played"))


def dealt_out(rows: DataFrame, partitions: int | None, *columns: str) -> DataFrame:
    """Rows with equal ``columns`` together, in so many partitions; without a number, Spark chooses it by the size of the shuffle files.

    These are compressed well, and sorting what a few of them hold may take more memory than a task has.
    """
    return rows.repartition(partitions, *columns) if partitions else rows.repartition(*columns)


def team_windows(long: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per team row: form letters, point sums, same-venue lags and season running sums, all over earlier rows.

    Columns added (``s`` = 1..5):

    - ``form``: previous up to five results newest first ('' when none); ``prev_outcome``.
    - ``trend_s``: points over the previous ``s`` matches at any venue, 0 when fewer than ``s`` exist.
    - ``lm_s``, ``ag_s``, ``sc_s``: points, goals and scored flag of the ``s``-th previous same-venue match.
    - ``venue_before``: number of earlier same-venue matches.
    - ``season_point``: running season sum, over same-venue rows, of ``trend_1`` (the previous match's points).
    - ``season_cum``: running season sum, over same-venue rows, of ``lm_1`` (0 when none).

    ``partitions`` fixes how many parts the teams are dealt out over.
    """
    long = dealt_out(_with_order(long), partitions, *TEAM)
    w_all = _ordered(*TEAM)
    w_ven = _ordered(*TEAM, "venue")
    w_sv = _ordered(*TEAM, "venue", "season").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    pts = outcome_points("outcome")
    prev = {s: F.lag("outcome", s).over(w_all) for s in LAGS}
    prev_pts = {s: F.lag(pts, s).over(w_all) for s in LAGS}
    cols = {
        "prev_outcome": prev[1],
        "form": F.concat_ws("", *[prev[s] for s in LAGS]),
    }
    for k in LAGS:
        total = prev_pts[1]
        for s in range(2, k + 1):
            total = total + prev_pts[s]
        cols[f"trend_{k}"] = F.coalesce(total, F.lit(0))
    for s in LAGS:
        cols[f"lm_{s}"] = F.lag(pts, s).over(w_ven)
        cols[f"ag_{s}"] = F.lag("goals_for", s).over(w_ven)
        cols[f"sc_{s}"] = F.lag((F.col("goals_for") > 0).cast("int"), s).over(w_ven)
    cols["venue_before"] = (F.row_number().over(w_ven) - 1).cast("int")
    staged = long.withColumns(cols)
    return staged.withColumns(
        {
            "season_point": F.sum("trend_1").over(w_sv).cast("int"),
            "season_cum": F.sum(F.coalesce(F.col("lm_1"), F.lit(0))).over(w_sv).cast("int"),
        }
    )


def fold_sides(long: DataFrame, columns: list[str], prefixes=("h", "a")) -> DataFrame:
    """Fold the two team rows of each match back into one row: ``<c>`` becomes ``h<c>`` and ``a<c>``."""
    ident = [c for c in MATCH_ID_COLUMNS if c in long.columns]
    aggs = []
    for c in columns:
        for venue, p in zip(("H", "A"), prefixes):
            aggs.append(F.max(F.when(F.col("venue") == venue, F.col(c))).alias(f"{p}{c}"))
    return long.groupBy(*ident).agg(*aggs)


def match_form(matches: DataFrame) -> DataFrame:
    """One row per match (or fixture) with both sides' window values from ``team_windows``."""
    cols = (
        ["form", "prev_outcome", "venue_before", "season_point", "season_cum"]
        + [f"trend_{k}" for k in LAGS]
        + [f"{x}_{s}" for s in LAGS for x in ("lm", "ag", "sc")]
    )
    return fold_sides(team_windows(team_perspective(matches)), cols, prefixes=("home_", "away_"))


def qualifies() -> F.Column:
    """Warm-up rule: the home side has five earlier home games and the away side five earlier away games."""
    return (F.col("home_venue_before") >= WARMUP_GAMES) & (F.col("away_venue_before") >= WARMUP_GAMES)


def rolling_means(qualified: DataFrame, ranged: bool = False, partitions: int | None = None, store=None) -> DataFrame:
    """Season rolling means over qualifying matches: this and up to four earlier ones of the same side.

    ``hag``: home team's ``ag_1`` (goals in its previous home match) by home team; ``hagc``: the away side's
    ``ag_1`` by home team; ``aag`` and ``aagc`` mirror them by away team. With ``ranged``, each partition of the result
    holds a range of leagues and away teams. ``partitions`` fixes how many there are; ``store`` stores the rows half way.
    """
    # Fixtures follow all played matches, also those of later dates.
    order = [F.col("played").desc(), *(c for c in TEAM_ORDER if c in qualified.columns and c != "unplayed")]
    frame = (-(ROLLING_ROWS - 1), 0)
    w_home = Window.partitionBy("league", "home_team", "season").orderBy(*order).rowsBetween(*frame)
    w_away = Window.partitionBy("league", "away_team", "season").orderBy(*order).rowsBetween(*frame)
    by_home = qualified.withColumns(
        {
            "hag": F.avg("home_ag_1").over(w_home),
            "hagc": F.avg("away_ag_1").over(w_home),
        }
    )
    if store:
        by_home = store(by_home)
    if ranged:
        by_home = by_home.repartitionByRange(*[partitions] * bool(partitions), "league", "away_team")
    elif partitions:
        by_home = by_home.repartition(partitions, "league", "away_team")
    return by_home.withColumns(
        {
            "aag": F.avg("away_ag_1").over(w_away),
            "aagc": F.avg("home_ag_1").over(w_away),
        }
    )


def extended_form(matches_with_stats: DataFrame) -> DataFrame:
    """Extra statistics per team row about earlier matches only (two rows per match).

    since_win: matches since the last win (all earlier matches if none); last_result; points3, points5
    over up to 3 or 5 previous; goals_avg5, conceded_avg5 over up to 5 previous at any venue;
    venue_goals_avg5 over up to 5 previous at this venue; corners_avg5, shots_avg5, on_target_avg5 of the
    team's own statistic over up to 5 previous, nulls skipped.
    """
    long = _with_order(team_perspective(matches_with_stats, extra=("corners", "shots", "on_target")))
    long = long.repartition(*TEAM)
    w_all = _ordered(*TEAM)
    w_ven = _ordered(*TEAM, "venue")
    before = w_all.rowsBetween(Window.unboundedPreceding, -1)
    last3 = w_all.rowsBetween(-3, -1)
    last5 = w_all.rowsBetween(-5, -1)
    ven5 = w_ven.rowsBetween(-5, -1)
    idx = F.row_number().over(w_all)
    staged = long.withColumn("_idx", idx)
    last_win = F.max(F.when(F.col("outcome") == "W", F.col("_idx"))).over(before)
    pts = outcome_points("outcome")
    return staged.select(
        "match_id",
        "venue",
        F.coalesce(F.col("_idx") - 1 - last_win, F.col("_idx") - 1).cast("int").alias("since_win"),
        F.lag("outcome", 1).over(w_all).alias("last_result"),
        F.sum(pts).over(last3).cast("int").alias("points3"),
        F.sum(pts).over(last5).cast("int").alias("points5"),
        F.avg("goals_for").over(last5).alias("goals_avg5"),
        F.avg("goals_against").over(last5).alias("conceded_avg5"),
        F.avg("goals_for").over(ven5).alias("venue_goals_avg5"),
        F.avg("corners").over(last5).alias("corners_avg5"),
        F.avg("shots").over(last5).alias("shots_avg5"),
        F.avg("on_target").over(last5).alias("on_target_avg5"),
    )


def form_codes(wide_form: DataFrame) -> DataFrame:
    """Distinct non-empty form strings of either side with their alphabetical rank code."""
    forms = wide_form.select(F.explode(F.array("home_form", "away_form")).alias("form"))
    return forms.where(F.length("form") > 0).distinct().withColumn("code", form_code("form"))


def categorical_codes(wide_form: DataFrame, team_ids: DataFrame) -> DataFrame:
    """Team numbers, previous-result codes (L 0, D 1, W 3) and form codes; rows missing any are dropped."""
    home_ids = team_ids.select("league", F.col("team").alias("home_team"), F.col("team_id").alias("home_id"))
    away_ids = team_ids.select("league", F.col("team").alias("away_team"), F.col("team_id").alias("away_id"))
    coded = (
        wide_form.join(home_ids, ["league", "home_team"], "left")
        .join(away_ids, ["league", "away_team"], "left")
        .select(
            "match_id",
            "home_id",
            "away_id",
            last_result_code("home_prev_outcome").alias("home_last"),
            last_result_code("away_prev_outcome").alias("away_last"),
            form_code("home_form").alias("home_code"),
            form_code("away_form").alias("away_code"),
        )
    )
    return coded.na.drop(how="any")

"""Model jobs: the league feature table, feature selection, balanced training rows, per-league logistic
models, their accuracy, and fixture predictions.

Each job first writes the feature table once under its run folder and reads it back, so the windows behind
it run once per job and later stages start from stored files instead of a long lineage.
"""

from __future__ import annotations

import functools
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside.operators import betting
from pitchside.operators import features as ft
from pitchside.operators import fixtures as fx
from pitchside.operators import history, teams
from pitchside.operators import models as md
from pitchside.operators import networks as nets
from pitchside.operators.results import INGEST_SCHEMA
from pitchside.plans.results import appended_history, complete_history, played_matches, results_ingest
from pitchside.session import brief_shuffles, run_folder, stored_steps
from pitchside.sources import store as st
from pitchside.sources import tables as t

TRAIN_SEASONS = ("1415", "1516", "1617", "1718", "1819")
BACKTEST_SEASONS, BACKTEST_SEASON = ("1415", "1516", "1617", "1718"), "1819"
WDW_CLASSES = {"h": 2, "d": 0, "a": 1}
MODELS = ["wdw_h", "wdw_d", "wdw_a", "dc", "ou25"]
# The feature table's column that holds each market's class.
CLASS_COLUMNS = {"wdw": "wdw_class", "dc": "dc", "ou25": "ou25"}
PREDICTION_COLUMNS = (
    "league string, match_date date, kickoff string, home_team string, away_team string, wdw string, dc string, "
    "ou25 string, h_prob double, d_prob double, a_prob double"
)
PREDICTION_KEY = ["league", "match_date", "kickoff", "home_team", "away_team"]


def spread_by_league(df: DataFrame, order: str) -> DataFrame:
    """Range-partition by (league, ``order``) before a league-partitioned write: each league's rows are spread
    over several tasks and files in proportion to its size, so a league holding a large share of the rows is
    not written by one task, and no task writes a file for every league."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, "league", order)


def replace_leagues(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the league-partitioned table at ``path``, replacing only the leagues present; return the table."""
    with brief_shuffles(df.sparkSession):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("league").parquet(path)
    return df.sparkSession.read.parquet(path)


def features_of_tables(
    match_history: DataFrame, fixture_lists: DataFrame, aliases: DataFrame, as_of=fx.DEFAULT_AS_OF,
    days: int = fx.DEFAULT_DAYS, team_ids: DataFrame | None = None, store=None,
) -> DataFrame:
    """The feature table of the given stored history and fixture lists, with the given team numbers or new ones.

    With ``store``, a function of ``stored_steps``, its steps are stored and its rows dealt out for ``store_features``."""
    clean = history.clean_history(match_history)
    fixtures = fx.upcoming_fixtures(fixture_lists, aliases, as_of, days)
    timeline = fx.match_timeline(clean, fixtures)
    if team_ids is None:
        team_ids = teams.team_dictionary(history.counted_names(match_history), fixtures)
    partitions = t.parts_of(match_history.select("match_id", "league", "season", "match_date", "kickoff", "home_team", "away_team", "home_goals", "away_goals"))
    return ft.feature_table(timeline, team_ids, store is not None, partitions, store)


def features_frame(
    spark: SparkSession, base: str, as_of=fx.DEFAULT_AS_OF, days: int = fx.DEFAULT_DAYS, team_ids: DataFrame | None = None,
    ingested: str | None = None, store=None,
) -> DataFrame:
    return features_of_tables(
        played_matches(spark, base, ingested), t.fixture_lists(spark, base), t.team_aliases(spark, base), as_of, days, team_ids, store
    )


def stored_features(spark: SparkSession, base: str, out: str, ingested: str | None = None) -> DataFrame:
    """Write the feature table partitioned by league under ``out`` and return it read back."""
    with stored_steps(spark) as store:
        return store_features(spark, features_frame(spark, base, ingested=ingested, store=store), out)


def store_features(spark: SparkSession, features: DataFrame, out: str) -> DataFrame:
    """Write a feature table that was computed with ``store``: its partitions hold few leagues each, so it is not shuffled again."""
    return replace_leagues(features, f"{out}/features")


def feature_build(spark: SparkSession, base: str, out: str | None = None, ingested: str | None = None) -> DataFrame:
    """The league feature table: warm-up-qualified matches and fixtures with the 51 candidates and targets."""
    return stored_features(spark, base, out or run_folder(spark, "feature_build"), ingested)


def feature_correlation(spark: SparkSession, base: str) -> DataFrame:
    return ft.feature_correlation(features_frame(spark, base))


def feature_selection(spark: SparkSession, base: str) -> DataFrame:
    return ft.feature_selection(ft.feature_correlation(features_frame(spark, base)))


def split_rows(features: DataFrame, seasons=TRAIN_SEASONS) -> DataFrame:
    """Training rows (played, in ``seasons``) and rows to score (unplayed fixtures), tagged by ``split``."""
    train = (F.col("played") == 1) & F.col("season").isin(list(seasons))
    return features.withColumn("split", F.when(train, "train").when(F.col("played") == 0, "score")).where(
        F.col("split").isNotNull()
    )


def train_score_split(spark: SparkSession, base: str) -> DataFrame:
    return split_rows(features_frame(spark, base))


def market_rows(train: DataFrame, markets) -> DataFrame:
    """Training rows once for each of ``markets``, with the market's class as ``label``."""
    classes = [F.struct(F.lit(m).alias("market"), F.col(CLASS_COLUMNS[m]).alias("label")) for m in markets]
    return train.select("league", "match_id", *[F.col(c).alias(f"_{c}") for c in ft.CANDIDATES], F.inline(F.array(*classes))).select(
        "market", "league", "label", "match_id", *[F.col(f"_{c}").alias(c) for c in ft.CANDIDATES]
    )


def balanced_rows(train: DataFrame, markets=("wdw", "dc"), store=None) -> DataFrame:
    """SMOTE-balanced training rows of the oversampled markets (wdw over its three classes, dc over two), in one pass
    with (market, league) as the group."""
    return md.smote(market_rows(train, markets), ["market", "league"], "label", ft.CANDIDATES, "match_id", store=store)


def smote_balance(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    features = stored_features(spark, base, out or run_folder(spark, "smote_balance"))
    train = split_rows(features).where(F.col("split") == "train")
    rows = balanced_rows(train)
    return rows.select("market", "league", "label", "synthetic", "match_id", *ft.CANDIDATES)


def training_table(spark: SparkSession, train: DataFrame, out: str, markets=ft.MARKETS) -> DataFrame:
    """Every model's training rows, written once: balanced for wdw and dc, plain for ou25.

    One market is balanced after the other, so that only one at a time takes room for it.
    """
    columns = ["market", "league", "label", *ft.CANDIDATES]
    path = f"{out}/training_rows"
    for i, market in enumerate(markets):
        with stored_steps(spark, held=3) as store, brief_shuffles(spark):
            rows = market_rows(train, [market]) if market == "ou25" else balanced_rows(train, [market], store)
            rows.select(*columns).write.mode("append" if i else "overwrite").parquet(path)
    return spark.read.parquet(path)


def _model_rows(rows: DataFrame) -> DataFrame:
    """Labels per binary model: ``model_key`` names league and model, ``y`` is 0 or 1."""
    label = F.col("label")
    outcomes = [F.struct(F.lit(f"wdw_{side}").alias("model"), (label == c).cast("double").alias("y")) for side, c in WDW_CLASSES.items()]
    single = F.array(F.struct(F.col("market").alias("model"), label.cast("double").alias("y")))
    models = F.when(F.col("market") == "wdw", F.array(*outcomes)).otherwise(single)
    return rows.select("league", F.inline(models)).withColumn("model_key", F.concat_ws("|", "league", "model"))


def positive_shares(rows: DataFrame) -> dict[str, float]:
    """Share of positive rows of each model; one number per league and model."""
    shares = _model_rows(rows).groupBy("model_key").agg(F.avg("y").alias("share"))
    return {r["model_key"]: r["share"] for r in shares.collect()}


def log_odds(share: float) -> float:
    """Log odds of a share, kept finite for a class that has no rows or all of them."""
    p = min(max(share, 1e-6), 1 - 1e-6)
    return math.log(p / (1 - p))


def train_models(
    spark: SparkSession, base: str, out: str | None = None, markets=ft.MARKETS, ingested: str | None = None
) -> DataFrame:
    """Fit and store every league's models; returns (league, market, model, feature, coefficient,
    converged)."""
    out = out or run_folder(spark, "models")
    return train_on(spark, stored_features(spark, base, out, ingested), out, markets=markets)


def store_team_numbers(features: DataFrame, out: str) -> None:
    """Store the team numbers that a feature table uses: it holds each team's number beside its name."""
    sides = [F.struct(F.col(f"{x}_team").alias("team"), F.col(f"{x}_id").cast("int").alias("team_id")) for x in ("home", "away")]
    replace_leagues(features.select("league", F.inline(F.array(*sides))).distinct(), f"{out}/team_numbers")


def train_on(
    spark: SparkSession, features: DataFrame, out: str, seasons=TRAIN_SEASONS, markets=ft.MARKETS
) -> DataFrame:
    """Fit the models of the leagues in a stored feature table and store them under ``out``: coefficients, selected
    inputs and team numbers, all partitioned by league, so other leagues keep theirs.

    Oversampling hides how common each class is. The intercepts are therefore moved by the difference in log odds
    between the plain and the balanced rows, which puts the class shares back into the probabilities.
    """
    train = split_rows(features, seasons).where(F.col("split") == "train")
    store_team_numbers(features, out)
    selected = replace_leagues(
        ft.feature_selection(ft.feature_correlation(train)).select("league", "market", "ordinal", "feature"),
        f"{out}/selected_features",
    )
    # At most leagues x 3 markets x 51 candidates rows.
    chosen: dict[tuple[str, str], list[tuple[int, str]]] = {}
    for r in selected.collect():
        chosen.setdefault((r["league"], r["market"]), []).append((r["ordinal"], r["feature"]))
    stored = training_table(spark, train, out, markets)
    fitted_shares, true_shares = positive_shares(stored), positive_shares(market_rows(train, markets))
    features_of = {}
    for key in fitted_shares:
        league, model = key.split("|")
        features_of[key] = [f for _, f in sorted(chosen.get((league, model.split("_")[0]), []))]
    features_of = {k: v for k, v in features_of.items() if v}
    # The three models of the match result share their rows.
    outcomes = {}
    for key in features_of:
        league, model = key.split("|")
        outcomes[key] = f"{league}|{model.split('_')[0]}", WDW_CLASSES.get(model.removeprefix("wdw_"), 1)
    rows = stored.withColumn("model_key", F.concat_ws("|", "league", "market"))
    coef = md.fit_logistic(spark, rows, features_of, label="label", all_features=ft.CANDIDATES, outcomes=outcomes)
    moved = coef["model_key"].map(lambda k: log_odds(true_shares[k]) - log_odds(fitted_shares[k]))
    coef["coefficient"] += moved.where(coef["feature"] == md.INTERCEPT, 0.0)
    coef["league"] = coef["model_key"].str.split("|").str[0]
    coef["model"] = coef["model_key"].str.split("|").str[1]
    coef["market"] = coef["model"].str.split("_").str[0]
    table = spark.createDataFrame(coef[["league", "market", "model", "feature", "coefficient", "converged"]])
    return replace_leagues(table, f"{out}/coefficients").select(*table.columns)


def train_wdw(spark: SparkSession, base: str) -> DataFrame:
    return train_models(spark, base, markets=["wdw"])


def train_dc(spark: SparkSession, base: str) -> DataFrame:
    return train_models(spark, base, markets=["dc"])


def train_ou25(spark: SparkSession, base: str) -> DataFrame:
    return train_models(spark, base, markets=["ou25"])


def scored(spark: SparkSession, rows: DataFrame, models: str) -> DataFrame:
    """Rows of a feature table with the labels and probabilities that the models stored under ``models`` give them.

    ``h_prob``, ``d_prob`` and ``a_prob`` are normalised to 1. Leagues that lack one of the models drop out.
    """
    coefficients = spark.read.parquet(f"{models}/coefficients")
    eta = md.linear_scores(rows, coefficients, ft.CANDIDATES, MODELS)
    p = {m: 1.0 / (1.0 + F.exp(-F.col(f"eta_{m}"))) for m in MODELS}
    total = p["wdw_h"] + p["wdw_d"] + p["wdw_a"]
    probabilities = eta.where(" and ".join(f"eta_{m} is not null" for m in MODELS)).withColumns({
        "h_prob": p["wdw_h"] / total, "d_prob": p["wdw_d"] / total, "a_prob": p["wdw_a"] / total,
        "dc_prob": p["dc"], "ou25_prob": p["ou25"],
    })
    h, d, a = F.col("h_prob"), F.col("d_prob"), F.col("a_prob")
    wdw = F.when((h >= d) & (h >= a), md.WDW_LABELS[2]).when(d >= a, md.WDW_LABELS[0]).otherwise(md.WDW_LABELS[1])
    labels = {
        "wdw": wdw,
        "dc": F.when(F.col("dc_prob") >= 0.5, md.DC_LABELS[1]).otherwise(md.DC_LABELS[0]),
        "ou25": F.when(F.col("ou25_prob") >= 0.5, md.OU25_LABELS[1]).otherwise(md.OU25_LABELS[0]),
    }
    names = {"wdw": md.WDW_LABELS, "dc": md.DC_LABELS, "ou25": md.OU25_LABELS}
    actual = {
        f"{m}_actual": functools.reduce(lambda c, kv: c.when(F.col(CLASS_COLUMNS[m]) == kv[0], kv[1]), names[m].items(), F)
        for m in ft.MARKETS
    }
    return probabilities.withColumns(actual).withColumns(labels).select(
        "match_id", *PREDICTION_KEY, *actual, *labels, "h_prob", "d_prob", "a_prob", "dc_prob", "ou25_prob"
    )


def accuracy(scores: DataFrame) -> DataFrame:
    """Per league and market the share of played rows whose label is right."""
    markets = [F.struct(F.lit(m).alias("market"), (F.col(m) == F.col(f"{m}_actual")).alias("right")) for m in ft.MARKETS]
    return scores.select("league", F.inline(F.array(*markets))).groupBy("league", "market").agg(
        F.avg(F.col("right").cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("rows")
    )


def fixture_predictions(spark: SparkSession, base: str, out: str | None = None, ingested: str | None = None) -> DataFrame:
    """Labels and probabilities of every warm-up-qualified fixture in a league with fitted models, written as
    the wide predictions table under ``out``."""
    out = out or run_folder(spark, "fixture_predictions")
    stored = predict_on(spark, stored_features(spark, base, out, ingested), out)
    return stored.select(*PREDICTION_KEY, "wdw", "dc", "ou25", "h_prob", "d_prob", "a_prob")


def predict_on(spark: SparkSession, features: DataFrame, out: str) -> DataFrame:
    """Train on a stored feature table, predict its fixture rows and write them under ``out/predictions``,
    replacing only the leagues present."""
    train_on(spark, features, out)
    wide = scored(spark, features.where(F.col("played") == 0), out).drop("match_id", *[f"{m}_actual" for m in ft.MARKETS])
    leagues = features.select("league").distinct()
    return replace_leagues(spread_by_league(wide, "match_date"), f"{out}/predictions").join(leagues, "league", "left_semi")


def score_fixtures(
    spark: SparkSession, base: str, models: str | None = None, ingested: str | None = None
) -> DataFrame:
    """Per fixture and market the predicted class and its probability (long form): for wdw the normalised
    probability of the chosen outcome, for dc the probability of an away win, for ou25 of over 2.5 goals.

    ``models`` is the folder of stored models, which are used as they are, with their team numbers; a team that has
    none counts as number 0. Without a folder, models are trained and stored first, and the fixtures of the feature table
    that they were trained on are scored.
    """
    if models is None:
        models = run_folder(spark, "score_fixtures")
        train_models(spark, base, models, ingested=ingested)
        features = spark.read.parquet(f"{models}/features")
    else:
        features = features_frame(spark, base, team_ids=spark.read.parquet(f"{models}/team_numbers"), ingested=ingested)
    rows = F.inline(F.array(
        F.struct(F.lit("wdw").alias("market"), F.col("wdw").alias("label"),
                 F.greatest("h_prob", "d_prob", "a_prob").alias("probability")),
        F.struct(F.lit("dc").alias("market"), F.col("dc").alias("label"), F.col("dc_prob").alias("probability")),
        F.struct(F.lit("ou25").alias("market"), F.col("ou25").alias("label"), F.col("ou25_prob").alias("probability")),
    ))
    return scored(spark, features.where(F.col("played") == 0), models).select(
        *PREDICTION_KEY, "h_prob", "d_prob", "a_prob", rows
    )


def model_accuracy(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per league and market the share of training matches that the fitted model classifies correctly."""
    out = out or run_folder(spark, "model_accuracy")
    features = stored_features(spark, base, out)
    train_on(spark, features, out)
    train = split_rows(features).where(F.col("split") == "train")
    return accuracy(scored(spark, train, out)).withColumnRenamed("accuracy", "train_accuracy")


def model_backtest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Predictions for the matches of ``BACKTEST_SEASON`` by models of ``BACKTEST_SEASONS``, beside what happened.

    Leagues whose training matches lack a class of any market are left out. The held-out accuracy per league and
    market is written to ``<out>/accuracy``.
    """
    out = out or run_folder(spark, "model_backtest")
    features = stored_features(spark, base, out).where(F.col("played") == 1)
    train_on(spark, features, out, BACKTEST_SEASONS)
    complete = split_rows(features, BACKTEST_SEASONS).where(F.col("split") == "train").groupBy("league").agg(
        *[F.size(F.collect_set(c)).alias(c) for c in CLASS_COLUMNS.values()]
    ).where("wdw_class = 3 and dc = 2 and ou25 = 2")
    held_out = features.where(F.col("season") == BACKTEST_SEASON).join(complete, "league", "left_semi")
    scored(spark, held_out, out).write.mode("overwrite").parquet(f"{out}/backtest")
    stored = spark.read.parquet(f"{out}/backtest")
    accuracy(stored).write.mode("overwrite").parquet(f"{out}/accuracy")
    return stored.select(
        "match_id", "league", *[f"{m}_actual" for m in ft.MARKETS], *ft.MARKETS, "h_prob", "d_prob", "a_prob"
    )


def unfinished_batches(spark: SparkSession, store: str) -> DataFrame:
    """``ingest_batch, league`` of every match batch whose leagues' predictions are not stored yet."""
    ingested = appended_history(spark, f"{store}/ingest", StructType.fromDDL(INGEST_SCHEMA))
    finished = st.read_or_empty(spark, f"{store}/finished", StructType.fromDDL("ingest_batch string, league string"))
    return ingested.select(F.col("batch").alias("ingest_batch"), "league").distinct().join(
        finished, ["ingest_batch", "league"], "left_anti"
    )


def refresh_incremental(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Ingest newly landed result files, then rebuild features, models and predictions only for the leagues
    the new matches touch, from all their matches, earlier ingests included. Other leagues keep what is stored.

    A league is finished once its predictions are stored, and only then noted under ``<store>/finished``. A run that was
    killed at any step before that is therefore made up for by the next one, whether or not new files have landed; every
    step replaces what the killed run may have left of it.

    Returns the refreshed leagues' predictions: no rows when nothing is left to do.
    """
    store = store or run_folder(spark, "refresh")
    results_ingest(spark, base, store=f"{store}/ingest")
    # Written first: files that another run ingests meanwhile stay for the next run.
    run = uuid.uuid4().hex[:12]
    batches = spark.read.parquet(st.write_batch(unfinished_batches(spark, store).coalesce(1), f"{store}/started", run))
    touched = batches.select("league").distinct()
    if touched.isEmpty():
        return spark.createDataFrame([], PREDICTION_COLUMNS)
    matches = complete_history(spark, base, f"{store}/ingest").join(touched, "league", "left_semi")
    fixtures = t.fixture_lists(spark, base).join(touched, "league", "left_semi")
    with stored_steps(spark) as step:
        features = store_features(spark, features_of_tables(matches, fixtures, t.team_aliases(spark, base), store=step), store)
    stored = predict_on(spark, features.join(touched, "league", "left_semi"), store)
    st.write_batch(batches, f"{store}/finished", run)
    return stored.select(*PREDICTION_KEY, "wdw", "dc", "ou25", "h_prob", "d_prob", "a_prob")


def train_btts_on(spark: SparkSession, features: DataFrame, out: str, seasons=TRAIN_SEASONS) -> DataFrame:
    """Fit every league's both-teams-to-score network on a stored feature table; store weights, input list and scaling."""
    train = split_rows(features, seasons).where(F.col("split") == "train")
    return replace_leagues(nets.fit_networks(train, ft.CANDIDATES, "btts").coalesce(1), f"{out}/networks")


def btts_accuracy(scores: DataFrame) -> DataFrame:
    """Per league the share of played rows whose probability is on the right side of one half."""
    right = ((F.col("btts_prob") > 0.5).cast("int") == F.col("btts")).cast("double")
    return scores.groupBy("league").agg(F.avg(right).alias("accuracy"), F.count(F.lit(1)).alias("rows"))


def train_btts(spark: SparkSession, base: str, out: str | None = None, ingested: str | None = None) -> DataFrame:
    """Per league a small network that predicts from the 51 candidates whether both teams score.

    Returns its layers, number of weights and training rows, and two shares of matches it gets right: of the training
    rows, and of the last season by a network that has seen only the seasons before it.
    """
    out = out or run_folder(spark, "train_btts")
    features = stored_features(spark, base, out, ingested)
    networks = train_btts_on(spark, features, out)
    earlier = train_btts_on(spark, features, f"{out}/held_out", BACKTEST_SEASONS)
    parts = {
        "train": nets.score_networks(split_rows(features).where("split = 'train'"), networks, "btts_prob"),
        "held_out": nets.score_networks(features.where((F.col("season") == BACKTEST_SEASON) & (F.col("played") == 1)), earlier, "btts_prob"),
    }
    summary = networks.select("league", F.array_join("layers", "-").alias("layers"), F.size("weights").alias("weights"), F.col("rows").alias("train_rows"))
    for name, scores in parts.items():
        summary = summary.join(btts_accuracy(scores).select("league", F.col("accuracy").alias(f"{name}_accuracy")), "league", "left")
    return summary


def btts_fixtures(spark: SparkSession, base: str, out: str | None = None, ingested: str | None = None) -> DataFrame:
    """For every upcoming fixture whether both teams will score, and with what probability, by stored networks.

    A folder ``out`` that already holds networks is scored with as it is, with its team numbers; without one, they are fitted
    first, and the fixtures of their feature table are scored. The predictions are stored under ``<out>/btts_predictions``.
    """
    out = out or run_folder(spark, "btts_fixtures")
    if not st.path_exists(spark, f"{out}/networks"):
        features = stored_features(spark, base, out, ingested)
        store_team_numbers(features, out)
        train_btts_on(spark, features, out)
    else:
        features = features_frame(spark, base, team_ids=spark.read.parquet(f"{out}/team_numbers"), ingested=ingested)
    scores = nets.score_networks(features.where(F.col("played") == 0).select(*PREDICTION_KEY, *ft.CANDIDATES), spark.read.parquet(f"{out}/networks"), "btts_prob")
    found = scores.select(*PREDICTION_KEY, (F.col("btts_prob") > 0.5).cast("int").alias("btts"), "btts_prob")
    return replace_leagues(spread_by_league(found, "match_date"), f"{out}/btts_predictions").select(*found.columns)


def betting_returns(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """What one unit on each backtested prediction would have brought at the stored odds, beside one on the favourite.

    Matches without a full set of usable odds for a market are left out of it. Bets, wins and profit per league and market
    are written to ``<out>/returns``.
    """
    out = out or run_folder(spark, "betting_returns")
    bets = betting.settle(model_backtest(spark, base, out), t.match_history(spark, base))
    bets.write.mode("overwrite").parquet(f"{out}/bets")
    stored = spark.read.parquet(f"{out}/bets")
    betting.returns(stored).coalesce(1).write.mode("overwrite").parquet(f"{out}/returns")
    return stored

"""Football jobs over the stored tables: cleaning, fixtures and form features.

Each function takes a session and the folder holding the stored tables and returns a lazy DataFrame. Jobs over played
matches also take ``ingested``, the folder of a result ingest, whose matches they then count too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.dates import next_weekday as next_weekday_expr
from pitchside.functions.dates import season_code
from pitchside.operators import fixtures as fx
from pitchside.operators import form, history, teams
from pitchside.plans.results import played_matches
from pitchside.sources import tables as t

LAGS = range(1, 6)


# ----- history ------------------------------------------------------------------------------------------


def clean_history(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    return history.clean_history(played_matches(spark, base, ingested))


def history_load(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    """Typed, de-duplicated played matches, one row per match."""
    return clean_history(spark, base, ingested).select(
        "match_id", "league", "season", "match_date", "home_team", "away_team", "home_goals", "away_goals", "result"
    )


def match_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One stored record per (league, season, date, teams): the earliest ingested, then smallest id."""
    h = t.match_history(spark, base).select(
        "match_id", "league", "season", "match_date", "home_team", "away_team", "ingested_at"
    )
    return history.match_dedupe(h).drop("ingested_at")


def team_translate(spark: SparkSession, base: str) -> DataFrame:
    """Stored matches with alias spellings replaced by canonical names."""
    h = t.match_history(spark, base).select("match_id", "league", "home_team", "away_team")
    return history.translate_teams(h, t.team_aliases(spark, base)).select("match_id", "home_team", "away_team")


def next_weekday(spark: SparkSession, base: str) -> DataFrame:
    d = t.match_history(spark, base).select("match_date").distinct()
    return d.select("match_date", next_weekday_expr("match_date").alias("next_weekday"))


def goal_flags(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    return form.goal_flags(clean_history(spark, base, ingested))


def match_points(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    return form.match_points(clean_history(spark, base, ingested))


def market_targets(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    """wdw_signed (H 3, D 0, A -3) for correlation, wdw_class (D 0, A 1, H 2) for training, dc, ou25."""
    m = clean_history(spark, base, ingested)
    r = F.col("result")
    return m.select(
        "match_id",
        F.when(r == "H", 3).when(r == "D", 0).otherwise(-3).alias("wdw_signed"),
        F.when(r == "H", 2).when(r == "D", 0).otherwise(1).alias("wdw_class"),
        (r == "A").cast("int").alias("dc"),
        ((F.col("home_goals") + F.col("away_goals")) >= 3).cast("int").alias("ou25"),
    )


def team_perspective(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    return form.team_perspective(clean_history(spark, base, ingested)).select(
        "match_id", "venue", "league", "season", "match_date", "team", "opponent",
        "goals_for", "goals_against", "outcome",
    )


# ----- form windows over played history -------------------------------------------------------------------


def history_form(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    """One row per played match with both sides' window values (see ``form.team_windows``)."""
    return form.match_form(clean_history(spark, base, ingested))


def form_string(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    return history_form(spark, base, ingested).select("match_id", "home_form", "away_form")


def form_points(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    f = history_form(spark, base, ingested)
    cols = [F.col(f"home_trend_{k}").alias("htrend" if k == 1 else f"htrend{k}") for k in LAGS]
    cols += [F.col(f"away_trend_{k}").alias("atrend" if k == 1 else f"atrend{k}") for k in LAGS]
    return f.select("match_id", *cols)


def season_form_total(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    f = history_form(spark, base, ingested)
    return f.select("match_id", F.col("home_season_point").alias("hpoint"), F.col("away_season_point").alias("apoint"))


def venue_lags(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    f = history_form(spark, base, ingested)
    cols = []
    for s in LAGS:
        cols += [
            F.col(f"home_lm_{s}").cast("int").alias(f"hlm_{s}"),
            F.col(f"away_lm_{s}").cast("int").alias(f"alm_{s}"),
            F.col(f"home_ag_{s}").cast("int").alias(f"hag_{s}"),
            F.col(f"away_ag_{s}").cast("int").alias(f"aag_{s}"),
            F.col(f"home_sc_{s}").cast("int").alias(f"hsc_{s}"),
            F.col(f"away_sc_{s}").cast("int").alias(f"asc_{s}"),
        ]
    return f.select("match_id", *cols)


def season_venue_points(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    f = history_form(spark, base, ingested)
    return f.select("match_id", F.col("home_season_cum").alias("hcum"), F.col("away_season_cum").alias("acum"))


def warmup_filter(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    """Played matches whose home side has five earlier home games and away side five earlier away games."""
    return history_form(spark, base, ingested).where(form.qualifies()).select("match_id")


def _rolled(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    return form.rolling_means(history_form(spark, base, ingested).where(form.qualifies()))


def rolling_goals(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    return _rolled(spark, base, ingested).select("match_id", "hag", "aag")


def rolling_opponent_goals(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    return _rolled(spark, base, ingested).select("match_id", "hagc", "aagc")


def extended_form(spark: SparkSession, base: str) -> DataFrame:
    return form.extended_form(history.history_with_stats(t.match_history(spark, base)))


def form_code(spark: SparkSession, base: str, ingested: str | None = None) -> DataFrame:
    return form.form_codes(history_form(spark, base, ingested))


# ----- fixtures ---------------------------------------------------------------------------------------------


def upcoming(spark: SparkSession, base: str, as_of=fx.DEFAULT_AS_OF, days: int = fx.DEFAULT_DAYS) -> DataFrame:
    return fx.upcoming_fixtures(t.fixture_lists(spark, base), t.team_aliases(spark, base), as_of, days)


def fixture_horizon(spark: SparkSession, base: str, as_of=fx.DEFAULT_AS_OF, days: int = fx.DEFAULT_DAYS) -> DataFrame:
    return fx.fixture_horizon(t.fixture_lists(spark, base), as_of, days)


def active_leagues(spark: SparkSession, base: str, as_of=fx.DEFAULT_AS_OF, days: int = fx.DEFAULT_DAYS) -> DataFrame:
    return fx.active_leagues(t.leagues(spark, base), upcoming(spark, base, as_of, days))


def match_timeline(
    spark: SparkSession, base: str, as_of=fx.DEFAULT_AS_OF, days: int = fx.DEFAULT_DAYS, ingested: str | None = None
) -> DataFrame:
    return fx.match_timeline(clean_history(spark, base, ingested), upcoming(spark, base, as_of, days))


def timeline_form(
    spark: SparkSession, base: str, as_of=fx.DEFAULT_AS_OF, days: int = fx.DEFAULT_DAYS, ingested: str | None = None
) -> DataFrame:
    """Window values for history and fixtures together; earlier fixtures count as 0-0 draws."""
    return form.match_form(match_timeline(spark, base, as_of, days, ingested))


def upcoming_fixture_form(
    spark: SparkSession, base: str, as_of=fx.DEFAULT_AS_OF, days: int = fx.DEFAULT_DAYS, ingested: str | None = None
) -> DataFrame:
    f = timeline_form(spark, base, as_of, days, ingested).where(F.col("played") == 0)
    return f.select(
        *fx.FIXTURE_KEY,
        "home_form",
        "away_form",
        F.col("home_trend_5").alias("home_points5"),
        F.col("away_trend_5").alias("away_points5"),
    )


def team_dictionary(spark: SparkSession, base: str, as_of=fx.DEFAULT_AS_OF, days: int = fx.DEFAULT_DAYS) -> DataFrame:
    names = history.counted_names(t.match_history(spark, base))
    return teams.team_dictionary(names, upcoming(spark, base, as_of, days))


def team_encode(spark: SparkSession, base: str, as_of=fx.DEFAULT_AS_OF, days: int = fx.DEFAULT_DAYS) -> DataFrame:
    ids = team_dictionary(spark, base, as_of, days)
    return teams.team_encode(clean_history(spark, base), ids).select("match_id", "home_id", "away_id")


def alias_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Team spellings that no alias covers and that split one team in two, with the team each belongs to."""
    return teams.alias_suggestions(
        t.match_history(spark, base), t.fixture_lists(spark, base), t.team_aliases(spark, base)
    )


def categorical_encode(
    spark: SparkSession, base: str, as_of=fx.DEFAULT_AS_OF, days: int = fx.DEFAULT_DAYS
) -> DataFrame:
    ids = team_dictionary(spark, base, as_of, days)
    return form.categorical_codes(history_form(spark, base), ids)


def fixtures_refresh(
    spark: SparkSession, base: str, as_of=fx.DEFAULT_AS_OF, days: int = fx.DEFAULT_DAYS, store: str | None = None
) -> DataFrame:
    """Upcoming fixtures in the horizon, written as the league-partitioned fixture store.

    The store is replaced whole (static overwrite), so a league without fixtures loses its old rows.
    """
    from pitchside.sources.sinks import replace_fixture_store

    fixtures = upcoming(spark, base, as_of, days).select(*fx.FIXTURE_KEY, "season")
    return replace_fixture_store(spark, fixtures, store)


def league_catalog(spark: SparkSession, base: str, last_season: str = "1920") -> DataFrame:
    """Each league's seasons from its first to ``last_season`` with division code and landing folder."""
    lg = t.leagues(spark, base)
    first = F.col("first_season")
    start = F.substring(first, 1, 2).cast("int")
    last_start = int(last_season[:2])
    # Two-digit start years are placed in a century window around 2000 so that '9900' precedes '0001'.
    start_full = F.when(start >= 50, start + 1900).otherwise(start + 2000)
    last_full = last_start + 1900 if last_start >= 50 else last_start + 2000
    rows = lg.select(
        "league", "division_code", "country",
        F.explode(F.sequence(start_full, F.greatest(start_full, F.lit(last_full)))).alias("start_year"),
    ).where(F.col("start_year") <= last_full)
    return rows.select(
        "league",
        season_code("start_year").alias("season"),
        "division_code",
        "country",
        F.concat(F.lit("landing/results/"), F.col("league"), F.lit("/"), season_code("start_year"), F.lit("/")).alias(
            "source_path"
        ),
    )

"""Team numbering: per league, every name seen in history or upcoming fixtures gets a number from 0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.names import plain_spelling
from pitchside.operators.ranking import Key, global_rank
from pitchside.sources.tables import dimension


def team_dictionary(clean: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Distinct names on either side of matches and fixtures, sorted by code point within each league.

    All names are ranked together and each league's first rank is taken off, so no task holds a whole league.
    """
    names = (
        clean.select("league", F.explode(F.array("home_team", "away_team")).alias("team"))
        .unionByName(fixtures.select("league", F.explode(F.array("home_team", "away_team")).alias("team")))
        .where(F.col("team").isNotNull())
        .distinct()
    )
    ranked = global_rank(names, [Key("league"), Key("team")], name="_number")
    first = ranked.groupBy("league").agg(F.min("_number").alias("_first"))
    return ranked.join(dimension(first), "league").select(
        "league", "team", (F.col("_number") - F.col("_first")).cast("int").alias("team_id")
    )


def team_encode(matches: DataFrame, team_ids: DataFrame) -> DataFrame:
    """Matches with ``home_id`` and ``away_id`` looked up from the league's team numbers."""
    home = team_ids.select("league", F.col("team").alias("home_team"), F.col("team_id").alias("home_id"))
    away = team_ids.select("league", F.col("team").alias("away_team"), F.col("team_id").alias("away_id"))
    return matches.join(home, ["league", "home_team"], "inner").join(away, ["league", "away_team"], "inner")


def _names(table: DataFrame) -> DataFrame:
    names = table.select("league", F.explode(F.array("home_team", "away_team")).alias("name"))
    return names.where(F.col("name").isNotNull())


def alias_suggestions(matches: DataFrame, fixtures: DataFrame, aliases: DataFrame) -> DataFrame:
    """Names without an alias that differ from another team of their league only by case, accents or spaces.

    The suggested team is the one that the aliases of the same plain spelling name, else the spelling that
    ``matches`` uses most often. ``uses`` counts the name on either side of ``matches``.
    """
    used = _names(matches).groupBy("league", "name").agg(F.count(F.lit(1)).alias("uses"))
    listed = _names(fixtures).distinct().withColumn("uses", F.lit(0).cast("long"))
    known = aliases.groupBy("league", F.col("alias").alias("name")).agg(F.min("team").alias("team"))
    names = (
        used.unionByName(listed)
        .unionByName(known.select("league", "name", F.lit(0).cast("long").alias("uses")))
        .groupBy("league", "name").agg(F.sum("uses").alias("uses"))
        .join(known, ["league", "name"], "left")
        .withColumn("plain", plain_spelling("name"))
    )
    teams = names.groupBy("league", "plain").agg(
        F.coalesce(F.min("team"), F.min(F.struct(-F.col("uses"), F.col("name")))["name"]).alias("suggested_team")
    )
    return names.where(F.col("team").isNull()).join(teams, ["league", "plain"]).where(
        F.col("name") != F.col("suggested_team")
    ).select("league", "name", "suggested_team", "uses")

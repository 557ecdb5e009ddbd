"""League tables from played matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.form import team_perspective


def league_table(matches: DataFrame) -> DataFrame:
    """One row per league, season and team: games, goals, points and the rank by points, goal difference, goals.

    The totals are summed before the window, which therefore sorts one row per team of a league's season.
    """
    sides = team_perspective(matches)
    count = lambda outcome: F.count_if(F.col("outcome") == outcome).cast("int")
    totals = sides.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).cast("int").alias("played"),
        count("W").alias("won"),
        count("D").alias("drawn"),
        count("L").alias("lost"),
        F.sum("goals_for").cast("int").alias("goals_for"),
        F.sum("goals_against").cast("int").alias("goals_against"),
    ).withColumns({
        "goal_difference": F.col("goals_for") - F.col("goals_against"),
        "points": 3 * F.col("won") + F.col("drawn"),
    })
    best_first = Window.partitionBy("league", "season").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc()
    )
    return totals.withColumn("rank", F.rank().over(best_first))

"""League tables from stored results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.quality import dedupe_results

#: Month in which a season starts.
SEASON_START = 7


def season_standings(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per sport, season and team: its record at home and away, points and place.

    Repeated loads of a game count once.  Season 2024 runs from July 2024 to June 2025.  Teams are placed by
    ``win_share``, in which a tie is half a win, then by point difference; equal teams share a place.
    """

    def side(own: str, other: str) -> Column:
        at_home = F.lit(own == "home")
        return F.struct(
            F.col(f"{own}_team").alias("team"), F.col(f"{own}_score").alias("own"), F.col(f"{other}_score").alias("other"), at_home.alias("at_home")
        )

    games = dedupe_results(results, aliases)
    season = (F.year("game_date") - (F.month("game_date") < SEASON_START).cast("int")).cast("long")
    sides = games.select("sport", season.alias("season"), F.explode(F.array(side("home", "away"), side("away", "home"))).alias("side"))
    sides = sides.select("sport", "season", "side.*")
    won = F.col("own") > F.col("other")
    records = sides.groupBy("sport", "season", "team").agg(
        F.count("*").alias("games"),
        F.count_if(won).alias("wins"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"),
        F.count_if(F.col("own") == F.col("other")).alias("ties"),
        F.count_if(won & F.col("at_home")).alias("home_wins"),
        F.count_if(won & ~F.col("at_home")).alias("away_wins"),
        F.sum("own").alias("points_for"),
        F.sum("other").alias("points_against"),
    )
    best_first = Window.partitionBy("sport", "season").orderBy(F.desc("win_share"), F.desc(F.col("points_for") - F.col("points_against")))
    return records.withColumn("win_share", (F.col("wins") + F.col("ties") / 2) / F.col("games")).withColumn("place", F.rank().over(best_first).cast("long"))

"""Spellings of team names that the games themselves give away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.expressions import ticker_date


def suggest_aliases(results: DataFrame, forecasts: DataFrame, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row for each spelling and roster team that stand for each other in some game.

    A team plays at most once a day.  So if two sources name the same home team on a day, but different away
    teams, these are one team under two names, and likewise for away teams.  A name that is not on the sport's
    roster is an alias of the one that is.  ``days`` counts the dates with such evidence, ``officials`` the
    teams found for the alias; more than one needs a look.  ``listed`` tells whether the alias table has the pair.
    """
    seen = results.select("sport", "game_date", F.col("home_team").alias("home"), F.col("away_team").alias("away"))
    forecast = forecasts.select("sport", ticker_date(F.col("event_ticker")).alias("game_date"), F.col("team_home").alias("home"), F.col("team_away").alias("away"))
    games = seen.unionByName(forecast.where("game_date IS NOT NULL")).distinct()
    sides = F.array(
        F.struct(F.lit("home").alias("side"), F.col("home").alias("opponent"), F.col("away").alias("name")),
        F.struct(F.lit("away").alias("side"), F.col("away").alias("opponent"), F.col("home").alias("name")),
    )
    official = roster.select("sport", F.col("team").alias("name"), F.lit(True).alias("official")).distinct()
    names = games.select("sport", "game_date", F.inline(sides)).join(official, ["sport", "name"], "left")
    game = ["sport", "game_date", "side", "opponent"]
    unknown = names.where("official IS NULL").select(*game, F.col("name").alias("alias"))
    known = names.where("official").select(*game, F.col("name").alias("official"))
    days = unknown.join(known, game).groupBy("sport", "alias", "official").agg(F.count_distinct("game_date").alias("days"))
    officials = days.groupBy("sport", "alias").agg(F.count("*").alias("officials"))
    listed = aliases.select("sport", "alias", F.col("canonical").alias("official"), F.lit(True).alias("listed")).distinct()
    return (
        days.join(officials, ["sport", "alias"]).join(listed, ["sport", "alias", "official"], "left")
        .select("sport", "alias", "official", "days", "officials", F.coalesce("listed", F.lit(False)).alias("listed"))
    )

"""Team names: alias canonicalisation, roster resolution and venue checks.

Names are matched exactly: case, accents and spaces all count.  Alias and
roster tables are small dimensions joined to game-grain rows; the joins carry
no hint, so Spark broadcasts them when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles them otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.expressions import head_before_comma


def alias_map(aliases: DataFrame) -> DataFrame:
    """One row per alias spelling with its canonical name (the least if listed twice)."""
    return (
        aliases.where(F.col("alias").isNotNull() & F.col("canonical").isNotNull())
        .groupBy("alias")
        .agg(F.min("canonical").alias("canonical"))
    )


def with_canonical(df: DataFrame, name_col: str, out_col: str, aliases: DataFrame) -> DataFrame:
    """Add ``out_col``: the canonical spelling of ``name_col``; unknown names pass through.

    ``aliases`` is the output of :func:`alias_map` (already one row per alias).
    """
    amap = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canon"))
    return (
        df.join(amap, df[name_col] == amap["_alias"], "left")
        .withColumn(out_col, F.coalesce(F.col("_canon"), F.col(name_col)))
        .drop("_alias", "_canon")
    )



def canonicalize_teams(forecasts: DataFrame, results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every distinct team spelling in forecasts and results with its canonical name.

    Output: ``source`` ('forecasts' or 'results'), ``name``, ``canonical``.
    """
    names = (
        forecasts.select(F.lit("forecasts").alias("source"), F.col("team_away").alias("name"))
        .unionByName(forecasts.select(F.lit("forecasts").alias("source"), F.col("team_home").alias("name")))
        .unionByName(results.select(F.lit("results").alias("source"), F.col("home_team").alias("name")))
        .unionByName(results.select(F.lit("results").alias("source"), F.col("away_team").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return with_canonical(names, "name", "canonical", alias_map(aliases)).select("source", "name", "canonical")


def _roster_by_code(roster: DataFrame) -> DataFrame:
    return roster.groupBy("sport", "code").agg(F.min("team").alias("_code_team")).withColumnRenamed(
        "sport", "_code_sport"
    )


def _roster_teams(roster: DataFrame) -> DataFrame:
    return (
        roster.groupBy("sport", "team")
        .agg(F.min("venue").alias("_team_venue"))
        .withColumnRenamed("sport", "_team_sport")
        .withColumnRenamed("team", "_team_name")
    )


def with_official(
    df: DataFrame, name_col: str, out_col: str, roster: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add ``out_col``: the roster team whose code equals the name, else its canonical spelling."""
    by_code = _roster_by_code(roster)
    df = df.join(
        by_code,
        (df["sport"] == by_code["_code_sport"]) & (df[name_col] == by_code["code"]),
        "left",
    ).drop("_code_sport", "code")
    df = with_canonical(df, name_col, "_canon_name", alias_map(aliases))
    return df.withColumn(out_col, F.coalesce(F.col("_code_team"), F.col("_canon_name"))).drop(
        "_code_team", "_canon_name"
    )


def resolve_team_names(results: DataFrame, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """Official roster name for every distinct (sport, name) stored in results.

    ``official`` is the team of the sport's roster whose code equals the name,
    else the canonical alias spelling; ``on_roster`` says whether that official
    name is one of the sport's roster teams.
    """
    names = (
        results.select("sport", F.col("home_team").alias("name"))
        .unionByName(results.select("sport", F.col("away_team").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    named = with_official(names, "name", "official", roster, aliases)
    teams = _roster_teams(roster)
    return named.join(
        teams, (named["sport"] == teams["_team_sport"]) & (named["official"] == teams["_team_name"]), "left"
    ).select("sport", "name", "official", F.col("_team_name").isNotNull().alias("on_roster"))


def resolve_venues(results: DataFrame, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compare each stored game's location with its home team's roster venue.

    Neutral sites are kept and only flagged.  For hockey, a feed that had no venue
    ('Unknown Venue') takes the home venue.  Venues compare on the text before
    the first comma, since sponsors rename arenas but keep the city suffix.
    """
    amap = alias_map(aliases)
    df = with_canonical(results, "home_team", "_canon_home", amap)
    teams = _roster_teams(roster)
    df = df.join(
        teams, (df["sport"] == teams["_team_sport"]) & (df["_canon_home"] == teams["_team_name"]), "left"
    )
    used = F.when(
        (F.col("sport") == "nhl") & (F.col("location") == "Unknown Venue"), F.col("_team_venue")
    ).otherwise(F.col("location"))
    return df.select(
        "sport",
        "game_date",
        "home_team",
        "away_team",
        "inserted_at",
        F.col("_team_venue").alias("home_venue"),
        used.alias("location_used"),
        F.when(
            F.col("_team_venue").isNotNull(),
            head_before_comma(used) == head_before_comma(F.col("_team_venue")),
        ).alias("venue_match"),
    )

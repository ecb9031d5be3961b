"""Profiles, freshness checks, load summaries and top-k listings.

Top-k listings sort on explicit tie-breakers so every limit is deterministic;
Spark plans ``orderBy(...).limit(n)`` as a per-partition top-k followed by a
merge of ``n`` rows per partition, never a full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.expressions import ticker_date
from scoreline.operators.calendar import in_season, sport_days
from scoreline.schemas import SPORTS


def _with_all(df: DataFrame, label: str = "all") -> DataFrame:
    return df.withColumn("sport", F.when(F.col("_g") == 1, F.lit(label)).otherwise(F.col("sport"))).drop("_g")


def results_profile(results: DataFrame) -> DataFrame:
    """Per sport and overall: rows, first and last date, distinct matchups as stored."""
    agg = results.rollup("sport").agg(
        F.grouping("sport").alias("_g"),
        F.count(F.lit(1)).alias("rows"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.count_distinct("game_date", "away_team", "home_team").alias("matchups"),
    )
    return _with_all(agg).select("sport", "rows", "first_date", "last_date", "matchups").orderBy("sport")


def forecasts_profile(forecasts: DataFrame) -> DataFrame:
    """Distinct forecast games by id, ticker date and raw names, with their date range."""
    games = forecasts.select(
        "game_id", ticker_date(F.col("event_ticker")).alias("_d"), "team_away", "team_home"
    ).distinct()
    return games.agg(
        F.count(F.lit(1)).alias("games"), F.min("_d").alias("first_date"), F.max("_d").alias("last_date")
    )


def sport_freshness(results: DataFrame) -> DataFrame:
    """Per sport: last stored game date, stored rows and distinct game days."""
    return (
        results.groupBy("sport")
        .agg(
            F.max("game_date").alias("last_date"),
            F.count(F.lit(1)).alias("games"),
            F.count_distinct("game_date").alias("game_days"),
        )
        .orderBy("sport")
    )


def daily_counts(results: DataFrame, n: int = 30) -> DataFrame:
    """Per sport, games and latest load time for each of its ``n`` most recent dates."""
    per_day = results.groupBy("sport", "game_date").agg(
        F.count(F.lit(1)).alias("games"), F.max("inserted_at").alias("last_inserted")
    )
    rank = F.row_number().over(Window.partitionBy("sport").orderBy(F.col("game_date").desc()))
    return (
        per_day.withColumn("_r", rank)
        .where(F.col("_r") <= n)
        .drop("_r")
        .orderBy("sport", F.col("game_date").desc())
    )


def missing_dates(
    spark: SparkSession, results: DataFrame, as_of="2025-03-01", sports=SPORTS, mode: str = "weekdays"
) -> DataFrame:
    """Candidate days in the 30 days before ``as_of`` on which a sport stored no game.

    ``mode='weekdays'`` keeps Monday to Friday; ``mode='season'`` keeps the days
    the season calendar allows for the sport.
    """
    as_of_day = dt.date.fromisoformat(str(as_of))
    days = sport_days(spark, sports, as_of_day - dt.timedelta(days=30), as_of_day - dt.timedelta(days=1))
    if mode == "season":
        days = days.where(in_season(F.col("sport"), F.col("day")))
    else:
        days = days.where(~F.dayofweek("day").isin(1, 7))
    stored = results.select("sport", F.col("game_date").alias("day")).distinct()
    return days.join(stored, ["sport", "day"], "left_anti").orderBy("sport", F.col("day").desc())


def run_summary(outcomes: DataFrame, start=None, end=None) -> DataFrame:
    """Per sport and overall: runs, inserted, skipped, errors, failed runs and success."""
    rows = outcomes
    if start is not None:
        rows = rows.where(F.col("feed_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("feed_date") <= F.lit(end).cast("date"))
    agg = rows.rollup("sport").agg(
        F.grouping("sport").alias("_g"),
        F.count(F.lit(1)).alias("runs"),
        F.sum("inserted").cast("long").alias("inserted"),
        F.sum("skipped").cast("long").alias("skipped"),
        F.sum("errors").cast("long").alias("errors"),
        F.count_if(F.lower("status") == "failed").alias("failed_runs"),
    )
    out = _with_all(agg).withColumn("success", F.col("failed_runs") == 0)
    return out.select(
        "sport",
        "runs",
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        "failed_runs",
        "success",
    ).orderBy("sport")


def backfill_summary(
    spark: SparkSession, outcomes: DataFrame, sports=SPORTS, start="2024-10-01", end="2025-04-30"
) -> DataFrame:
    """For planned sport-days: days, successful, empty and failed (by last attempt), inserted."""
    planned = sport_days(spark, sports, start, end).withColumnRenamed("day", "feed_date")
    # One row per sport and day of the requested range, a size fixed by the range.
    attempts = outcomes.join(F.broadcast(planned), ["sport", "feed_date"], "left_semi")
    last = attempts.groupBy("sport", "feed_date").agg(
        F.max(F.struct("started_at", "run_id", F.lower("status").alias("status"))).alias("_last"),
        F.sum("inserted").alias("_inserted"),
    )
    per_day = planned.join(last, ["sport", "feed_date"], "left").select(
        "sport",
        F.coalesce(F.col("_last.status"), F.lit("failed")).alias("status"),
        F.coalesce(F.col("_inserted"), F.lit(0)).alias("inserted"),
    )
    return (
        per_day.groupBy("sport")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("status") == "loaded").alias("successful"),
            F.count_if(F.col("status") == "empty").alias("empty"),
            F.count_if(F.col("status") == "failed").alias("failed"),
            F.sum("inserted").cast("long").alias("inserted"),
        )
        .orderBy("sport")
    )


LATEST_COLUMNS = ("sport", "game_date", "home_team", "away_team", "home_score", "away_score", "inserted_at", "game_id")


def latest_results(results: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest stored games by date, ties to the later load, then names."""
    return (
        results.select(*LATEST_COLUMNS)
        .orderBy(
            F.col("game_date").desc(), F.col("inserted_at").desc(), "sport", "home_team", "away_team"
        )
        .limit(n)
    )


def latest_matched_results(results: DataFrame, n: int = 5) -> DataFrame:
    """As latest_results, over games that carry an id."""
    return latest_results(results.where(F.col("game_id").isNotNull()), n)


def settled_sample(forecasts: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` settled forecast rows by game id, market and forecast id."""
    return (
        forecasts.where(F.col("actual_team_away_points").isNotNull())
        .orderBy(F.col("game_id").asc_nulls_last(), "market_ticker", "forecast_id")
        .limit(n)
    )


def games_by_date(results: DataFrame, on_date="2025-02-09", sport=None) -> DataFrame:
    """Every stored game of one date (and optionally one sport), ordered by home team."""
    rows = results.where(F.col("game_date") == F.lit(on_date).cast("date"))
    if sport is not None:
        rows = rows.where(F.col("sport") == sport)
    return rows.orderBy("home_team", "away_team", "inserted_at").select(
        "sport", "game_date", "home_team", "away_team", "home_score", "away_score", "location"
    )


def _week_ending(day: str) -> list[dt.date]:
    last = dt.date.fromisoformat(day)
    return [last - dt.timedelta(days=k) for k in range(6, -1, -1)]


def id_status_by_date(results: DataFrame, dates=None) -> DataFrame:
    """Stored games on listed dates labelled 'HAS ID' or 'MISSING', with a tally per label."""
    dates = list(dates) if dates else _week_ending("2025-02-09")
    rows = results.where(F.col("game_date").isin([F.lit(d).cast("date") for d in dates]))
    labelled = rows.select(
        "game_date",
        "sport",
        "home_team",
        "away_team",
        "game_id",
        "inserted_at",
        F.when(F.col("game_id").isNotNull(), "HAS ID").otherwise("MISSING").alias("status"),
    )
    tally = labelled.groupBy("status").agg(F.count(F.lit(1)).alias("label_count"))
    return (
        labelled.join(F.broadcast(tally), "status")
        .orderBy("game_date", "home_team", "away_team", "inserted_at")
        .select("game_date", "sport", "home_team", "away_team", "game_id", "status", "label_count")
    )

"""Coverage and reconciliation between stored forecasts and stored results.

These read the tables as stored (no settlement is applied).  Existence tests
against results are semi joins on distinct game ids, and distinct counts are
planned by Spark as two-level partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.expressions import pct
from scoreline.functions.joins import bounded

def _settled():
    """A forecast row is settled once its away points are filled."""
    return F.col("actual_team_away_points").isNotNull()


def result_ids(results: DataFrame) -> DataFrame:
    """Distinct non-NULL game ids present in results."""
    return results.where(F.col("game_id").isNotNull()).select("game_id").distinct()


def _with_results(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    ids = bounded(result_ids(results), rows_of=results.where(F.col("game_id").isNotNull()).select("game_id"))
    return forecasts.join(ids, "game_id", "left_semi")


def pending_settlement(forecasts: DataFrame, results: DataFrame, mode: str = "full") -> DataFrame:
    """Rows and distinct games that have a result but still lack scores (or a grade).

    ``mode='preview'`` tests the scores only.  Rows that can never be graded (an
    away pick alone) stay pending for ever; jobs count real changes instead.
    """
    missing = F.col("actual_team_away_points").isNull()
    if mode != "preview":
        missing = missing | F.col("model_bet_correct").isNull() | F.col("market_bet_correct").isNull()
    rows = _with_results(forecasts, results).where(missing)
    return rows.agg(
        F.count(F.lit(1)).alias("pending_rows"), F.count_distinct("game_id").alias("pending_games")
    )


def settlement_coverage(forecasts: DataFrame) -> DataFrame:
    """Distinct forecast games: all, with actuals and without; a partly settled game counts in both."""
    rows = forecasts.where(F.col("game_id").isNotNull())
    per_game = rows.groupBy("game_id").agg(
        F.max(_settled().cast("int")).alias("_any_settled"), F.min(_settled().cast("int")).alias("_all_settled")
    )
    return per_game.agg(
        F.count(F.lit(1)).alias("total_games"),
        F.count_if(F.col("_any_settled") == 1).alias("with_actuals"),
        F.count_if(F.col("_all_settled") == 0).alias("without_actuals"),
    )


def matched_coverage(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """settlement_coverage limited to forecast games that have a stored result."""
    return settlement_coverage(_with_results(forecasts, results))


def missing_grades(forecasts: DataFrame) -> DataFrame:
    """Settled rows and how many lack each forecaster's grade."""
    rows = forecasts.where(_settled())
    return rows.agg(
        F.count(F.lit(1)).alias("settled_rows"),
        F.count_if(F.col("model_bet_correct").isNull()).alias("model_missing"),
        F.count_if(F.col("market_bet_correct").isNull()).alias("market_missing"),
    )


def _forecast_counts(forecasts: DataFrame) -> DataFrame:
    return forecasts.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.count(F.lit(1)).alias("forecast_rows"),
        F.count_if(_settled()).alias("settled_rows"),
        F.max("actual_team_away_points").alias("max_stored_away"),
    )


def sync_health(results: DataFrame, forecasts: DataFrame, n: int = 10) -> DataFrame:
    """For the ``n`` latest stored games with an id: forecast rows, settled rows, status."""
    games = (
        results.where(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(F.max("game_date").alias("game_date"))
        .orderBy(F.col("game_date").desc(), F.col("game_id").desc())
        .limit(n)
    )
    counts = _forecast_counts(forecasts.join(F.broadcast(games.select("game_id")), "game_id", "left_semi"))
    per_game = games.join(counts, "game_id", "left").select(
        "game_id",
        "game_date",
        F.coalesce(F.col("forecast_rows"), F.lit(0)).cast("long").alias("forecast_rows"),
        F.coalesce(F.col("settled_rows"), F.lit(0)).cast("long").alias("settled_rows"),
    )
    status = (
        F.when(F.col("forecast_rows") == 0, "no forecasts")
        .when(F.col("settled_rows") == F.col("forecast_rows"), "synced")
        .otherwise("missing")
    )
    labelled = per_game.withColumn("status", status)
    # n rows at most: the pass flag is computed over them in one small task.
    everything = Window.partitionBy()
    return labelled.withColumn(
        "passed", ~F.max((F.col("status") == "missing").cast("int")).over(everything).cast("boolean")
    ).orderBy(F.col("game_date").desc(), F.col("game_id").desc())


def forecast_rows_per_game(results: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per game present in both tables, latest first: rows, highest stored away score, actuals."""
    games = results.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.max("game_date").alias("game_date")
    )
    counts = _forecast_counts(forecasts)
    return (
        games.join(counts, "game_id", "inner")
        .select(
            "game_id",
            "game_date",
            "forecast_rows",
            "max_stored_away",
            F.col("max_stored_away").isNotNull().alias("has_actuals"),
        )
        .orderBy(F.col("game_date").desc(), "game_id")
    )


def markets_per_game(results: DataFrame, forecasts: DataFrame, dates=None) -> DataFrame:
    """Distinct market tickers per stored (game_id, game_date), optionally for listed dates."""
    games = results.where(F.col("game_id").isNotNull())
    if dates:
        games = games.where(F.col("game_date").isin([F.lit(d).cast("date") for d in dates]))
    games = games.select("game_id", "game_date").distinct()
    markets = (
        forecasts.where(F.col("game_id").isNotNull() & F.col("market_ticker").isNotNull())
        .groupBy("game_id")
        .agg(F.count_distinct("market_ticker").alias("markets"))
    )
    return (
        games.join(markets, "game_id", "left")
        .select("game_id", "game_date", F.coalesce(F.col("markets"), F.lit(0)).cast("long").alias("markets"))
        .orderBy(F.col("game_date").desc(), "game_id")
    )


def id_coverage(results: DataFrame) -> DataFrame:
    """Stored results: rows, with and without id, percent with id, distinct ids."""
    agg = results.agg(
        F.count(F.lit(1)).alias("games"),
        F.count("game_id").alias("with_id"),
        F.count_distinct("game_id").alias("distinct_ids"),
    )
    return agg.select(
        "games",
        "with_id",
        (F.col("games") - F.col("with_id")).alias("without_id"),
        pct(F.col("with_id"), F.col("games")).alias("pct_with_id"),
        "distinct_ids",
    )

"""The stored forecasts: partitions that a settlement can replace one by one, and an index of their games.

Forecasts are partitioned by sport and ticker date, so settling the games of one day rewrites
that day; in tables of less than ``DAILY_FROM`` rows, whose days would be tiny files, its month.  The
index ``forecast_games`` has one row for each game of a partition: its id, date and names, for finding the
ids of results, and how many of its forecasts are settled or could be, for finding what to settle and for
coverage.  It is small next to the forecasts, which no daily job needs to scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.expressions import ticker_date
from scoreline.operators.settlement import open_cells
from scoreline.sources.store import TableStore

FORECASTS = "forecasts"
FORECAST_GAMES = "forecast_games"
FORECAST_PARTITIONS = ("sport", "ticker_period")
NO_DATE = "none"
#: Rows from which on a partition holds a day instead of a month.
DAILY_FROM = 100_000_000
_MONTH, _DAY = len("2025-01"), len("2025-01-31")


def with_period(forecasts: DataFrame, length: int) -> DataFrame:
    """Add the partition column ``ticker_period``: the first ``length`` letters of the ticker's date, or ``none``."""
    period = F.substring(ticker_date(F.col("event_ticker")).cast("string"), 1, length)
    return forecasts.withColumn("ticker_period", F.coalesce(period, F.lit(NO_DATE)))


def _period_length(store: TableStore) -> int:
    """How the store's index writes periods; a new one follows the number of forecasts."""
    if not store.exists(FORECAST_GAMES):
        return _DAY if store.read(FORECASTS).count() >= DAILY_FROM else _MONTH
    dated = store.read(FORECAST_GAMES).where(F.col("ticker_period") != NO_DATE).select(F.length("ticker_period")).first()
    return dated[0] if dated else _MONTH


def summarise_games(forecasts: DataFrame) -> DataFrame:
    """The index rows of forecasts that have their ``ticker_period``; forecasts without a game id have none."""
    return (
        forecasts.where("game_id IS NOT NULL")
        .groupBy(*FORECAST_PARTITIONS, "game_id", ticker_date(F.col("event_ticker")).alias("game_date"), "team_away", "team_home")
        .agg(
            F.count("*").alias("forecasts"), F.count("actual_team_away_points").alias("settled"),
            F.count_if(open_cells() > 0).alias("open_rows"), F.sum(open_cells()).alias("open_cells"),
        )
    )


def forecast_games(store: TableStore) -> DataFrame:
    """The store's game index; the first call builds it from all forecasts."""
    if not store.exists(FORECAST_GAMES):
        store.create(FORECAST_GAMES, summarise_games(with_period(store.read(FORECASTS), _period_length(store))).coalesce(8))
    return store.read(FORECAST_GAMES)


def create_forecasts(store: TableStore, empty: DataFrame) -> None:
    """Create the partitioned forecasts table and its index if absent; ``empty`` has the columns and no rows."""
    if not store.exists(FORECASTS):
        rows = with_period(empty, _MONTH)
        store.publish(FORECASTS, rows, partition_by=FORECAST_PARTITIONS, hidden=("ticker_period",))
    forecast_games(store)


def stored_copies(store: TableStore, arrived: DataFrame) -> tuple[DataFrame, list[tuple]]:
    """The ids of stored forecasts in the partitions that ``arrived`` belongs to, and these partitions.

    Copies of a forecast have the same ticker, so no other partition can hold one.
    """
    # At most one row for each sport and calendar day reaches the driver.
    found = with_period(arrived, _period_length(store)).select(*FORECAST_PARTITIONS).distinct().collect()
    periods = [(p["sport"], p["ticker_period"]) for p in found]
    return store.read_partitions(FORECASTS, periods).select("forecast_id"), periods


def add_forecasts(store: TableStore, new: DataFrame) -> None:
    """Append forecasts to the table and their games to the index, without reading those stored before."""
    forecast_games(store)
    rows = with_period(new, _period_length(store))
    store.append(FORECASTS, rows)
    store.append(FORECAST_GAMES, summarise_games(rows))


def publish_forecasts(store: TableStore, forecasts: DataFrame, count: int) -> int:
    """Replace all forecasts by ``count`` rows, partitioned, and build their index anew; returns the table's version."""
    length = _period_length(store)
    version = store.publish(
        FORECASTS, with_period(forecasts, length), check=lambda staged: staged.count() == count, partition_by=FORECAST_PARTITIONS, hidden=("ticker_period",)
    )
    store.publish(FORECAST_GAMES, summarise_games(with_period(store.read(FORECASTS), length)).coalesce(8))
    return version


def rewrite_periods(store: TableStore, periods: list[tuple], change) -> int:
    """Replace the forecasts of the listed (sport, ticker_period) partitions by ``change`` of them; returns the table's version.

    ``change`` keeps the number of rows and every column.  A table that is not partitioned yet is rewritten
    whole, once.  The index follows the forecasts; if a job dies in between, the games count as open still,
    and the next settlement repeats their partitions.
    """
    if not store.is_laid_out(FORECASTS, FORECAST_PARTITIONS):
        before = store.read(FORECASTS)
        return publish_forecasts(store, change(before), before.count())
    rows = store.read_partitions(FORECASTS, periods)
    count = rows.count()
    store.replace_partitions(FORECASTS, change(rows), check=lambda staged: staged.count() == count)
    index_periods(store, periods)
    return store.version(FORECASTS)


def index_periods(store: TableStore, periods: list[tuple]) -> None:
    """Build the index of the listed (sport, ticker_period) partitions anew from their forecasts."""
    renewed = store.spark.createDataFrame(periods, "sport string, ticker_period string")
    kept = store.read(FORECAST_GAMES).join(F.broadcast(renewed), list(FORECAST_PARTITIONS), "left_anti")
    store.publish(FORECAST_GAMES, kept.unionByName(summarise_games(store.read_partitions(FORECASTS, periods))).coalesce(8))


def coverage_of_games(games: DataFrame) -> DataFrame:
    """Settlement coverage from the index: distinct games, with actuals and without; a partly settled game counts in both."""
    per_game = games.groupBy("game_id").agg(F.sum("settled").alias("settled"), F.sum("forecasts").alias("forecasts"))
    return per_game.agg(
        F.count("*").alias("total_games"), F.count_if(F.col("settled") > 0).alias("with_actuals"), F.count_if(F.col("settled") < F.col("forecasts")).alias("without_actuals")
    )

"""The settlement job: settle forecasts and republish those that change.

The stored game index tells which games have a result but forecasts that lack values it would fill,
however they came to lack them: a load that died before it settled is made up for by the next
settlement.  Only the partitions of these games are read, settled, checked to keep their row count and
switched.  Where nothing can be filled, nothing is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.coverage import settlement_coverage
from scoreline.operators.settlement import resettle_dates, result_by_game, settle_forecasts, settlement_delta
from scoreline.schemas import SETTLED_COLUMNS
from scoreline.sources.forecasts_table import FORECAST_GAMES, FORECAST_PARTITIONS, FORECASTS, coverage_of_games, forecast_games, publish_forecasts, rewrite_periods
from scoreline.sources.store import TableStore

RESULTS = "game_results"


@dataclass
class SettlementReport:
    pending_rows: int
    filled_cells: int
    published_version: int | None
    coverage: DataFrame


def _settle_periods(store: TableStore, change, again: DataFrame | None = None) -> SettlementReport:
    """Apply ``change`` to the partitions with something to fill, or with a game in ``again`` (game_id)."""
    games = forecast_games(store)
    results = store.read(RESULTS).where("game_id IS NOT NULL").select("game_id").distinct()
    due = games.where("open_cells > 0").join(results, "game_id", "left_semi").select(*FORECAST_PARTITIONS, "open_rows", "open_cells")
    if again is not None:
        repeated = games.join(again.select("game_id").distinct(), "game_id", "left_semi")
        due = due.unionByName(repeated.select(*FORECAST_PARTITIONS, F.lit(0).alias("open_rows"), F.lit(0).alias("open_cells")))
    # At most one row for each sport and calendar day reaches the driver.
    periods = due.groupBy(*FORECAST_PARTITIONS).agg(F.sum("open_rows").alias("rows"), F.sum("open_cells").alias("cells")).collect()
    version = rewrite_periods(store, [(d["sport"], d["ticker_period"]) for d in periods], change) if periods else None
    return SettlementReport(sum(d["rows"] for d in periods), sum(d["cells"] for d in periods), version, coverage_of_games(forecast_games(store)))


def settle_and_publish(store: TableStore, compat: bool = False) -> SettlementReport:
    """Settle the store's forecasts against its results and republish the partitions that change."""
    results = store.read(RESULTS)
    if not compat and store.exists(FORECAST_GAMES):
        return _settle_periods(store, lambda rows: settle_forecasts(rows, results))
    # Without an index yet, or with ``compat``, where games without a result change too, all forecasts are looked at.
    forecasts = store.read(FORECASTS)
    delta = settlement_delta(forecasts, results, compat).first()
    if not delta["filled_cells"]:
        return SettlementReport(int(delta["pending_rows"]), 0, None, settlement_coverage(forecasts))
    version = publish_forecasts(store, settle_forecasts(forecasts, results, compat), delta["rows"])
    return SettlementReport(int(delta["pending_rows"]), int(delta["filled_cells"]), version, settlement_coverage(store.read(FORECASTS)))


def resettle_and_publish(store: TableStore, dates, compat: bool = False) -> SettlementReport:
    """Recompute settlement for games whose result is on ``dates``; all others settle normally."""
    results = store.read(RESULTS)
    if compat:
        settle_and_publish(store, compat)
    listed = result_by_game(results).where(F.col("_res_date").isin([F.lit(d).cast("date") for d in dates]))
    return _settle_periods(store, lambda rows: resettle_dates(rows, results, dates, compat), listed.select(F.col("_res_game_id").alias("game_id")))


def resettle_games_and_publish(store: TableStore, games: DataFrame) -> SettlementReport:
    """Recompute settlement for the games in ``games`` (each game_id once); all others settle normally."""
    results = store.read(RESULTS)

    def again(rows: DataFrame) -> DataFrame:
        marked = rows.join(games.select("game_id", F.lit(True).alias("_again")), "game_id", "left")
        emptied = {c: F.when(F.col("_again").isNull(), F.col(c)).alias(c) for c in SETTLED_COLUMNS}
        return settle_forecasts(marked.select(*[emptied.get(c, c) for c in rows.columns]), results)

    return _settle_periods(store, again, games)

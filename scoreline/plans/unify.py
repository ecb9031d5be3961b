"""One id for each game: join the ids that forecasts and results use for the same game.

Forecasts name a game by its id and by its match key (sport, ticker date, canonical teams).  Ids that share
a key, directly or over further ids and keys, are one game's.  All of this is worked out on the stored index of
forecast games; of the forecasts only rows without an id are scanned, and only partitions in which
an id changes are rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.expressions import ticker_date
from scoreline.functions.graph import connected_components
from scoreline.functions.joins import fits, salted_left_join
from scoreline.operators.matching import MATCH_KEY, with_matched_id
from scoreline.operators.settlement import settle_forecasts
from scoreline.operators.teams import alias_map, with_canonical
from scoreline.plans.repairs import publish_results
from scoreline.plans.settle import settle_and_publish
from scoreline.schemas import RESULT_COLUMNS
from scoreline.session import materialize
from scoreline.sources.forecasts_table import FORECAST_PARTITIONS, FORECASTS, forecast_games, rewrite_periods, with_period
from scoreline.sources.store import TableStore

RESULTS = "game_results"
#: Tasks over which the forecasts of one game are spread where the changed ids are too many to broadcast.
SALTS = 32


@dataclass
class UnifyReport:
    changed_forecasts: int
    changed_results: int


def _keyed(games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``key``, the match key as one string; null without a date."""
    names = alias_map(aliases)
    named = with_canonical(with_canonical(games, "team_away", "_away", names), "team_home", "_home", names)
    key = F.to_json(F.struct("sport", "game_date", "_away", "_home"))
    return named.withColumn("key", F.when(F.col("game_date").isNotNull(), key)).drop("_away", "_home")


def unified_ids(games: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The least id of each game, by old id (``game_id``, ``new_id``) and by match key (``key``, ``new_id``).

    ``games`` has sport, game_id, game_date, team_away and team_home.  Ids and keys without a date or id
    to link them are left out, because nothing changes for them.
    """
    # Ids sort before keys, so the least node of a component is its least id.
    links = _keyed(games, aliases).select(F.concat(F.lit("0"), "game_id").alias("a"), F.concat(F.lit("1"), "key").alias("b")).dropna()
    parts = connected_components(links).select("node", F.substring("component", F.lit(2), F.length("component")).alias("new_id"))
    named = parts.select(F.substring("node", 1, 1).alias("kind"), F.substring("node", F.lit(2), F.length("node")).alias("name"), "new_id")
    named = materialize(named)
    return (
        named.where("kind = '0'").select(F.col("name").alias("game_id"), "new_id"),
        named.where("kind = '1'").select(F.col("name").alias("key"), "new_id"),
    )


def _replace(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` with the ``new_id`` of their ``key`` as game_id, where ``ids`` has one."""
    side = ids.select(F.col(key).alias("_key"), "new_id")
    if fits(side):
        joined = rows.join(F.broadcast(side), rows[key] == side["_key"], "left")
    else:
        joined = salted_left_join(rows, side, key, "_key", SALTS, F.xxhash64("forecast_id", "market_ticker", "created_at"))
    return joined.withColumn("game_id", F.coalesce("new_id", "game_id")).drop("_key", "new_id")


def unify_game_ids(store: TableStore, aliases: DataFrame) -> UnifyReport:
    """Give all forecasts and results of one game its least id, republish both and settle the forecasts.

    Forecasts without an id take that of their match key.  A result whose id no forecast has takes the id that
    its own key has among the forecasts, and keeps the old one if there is none.  A second run changes nothing,
    and completes one that died after the results were published.
    """
    games = forecast_games(store)
    by_id, by_key = unified_ids(games, aliases)
    moved = materialize(by_id.where("game_id <> new_id"))
    period_length = games.where(F.col("game_date").isNotNull()).select(F.length("ticker_period")).first()

    # Results first: their new ids are among the old ids of forecasts, so a repeated run finds them again.
    known = games.select("game_id").distinct().join(moved, "game_id", "left").select("game_id", F.coalesce("new_id", "game_id").alias("_of_game"))
    new_games = games.join(moved, "game_id", "left").withColumn("game_id", F.coalesce("new_id", "game_id"))
    matched = with_matched_id(store.read(RESULTS).join(known, "game_id", "left"), new_games.select("sport", "game_id", "game_date", "team_away", "team_home"), aliases)
    new_id = F.coalesce("_of_game", "matched_id", "game_id")
    results = materialize(matched.select(*[c for c in RESULT_COLUMNS if c != "game_id"], new_id.alias("game_id"), (~new_id.eqNullSafe(F.col("game_id"))).alias("_changed")))
    changed_results = results.where("_changed").count()
    if changed_results:
        publish_results(store, results)

    def nameless(rows: DataFrame) -> DataFrame:
        return _keyed(rows.where("game_id IS NULL").withColumn("game_date", ticker_date(F.col("event_ticker"))), aliases)

    def change(rows: DataFrame) -> DataFrame:
        with_id = _replace(rows.where("game_id IS NOT NULL"), moved, "game_id")
        found = _replace(nameless(rows), by_key, "key")
        return settle_forecasts(with_id.unionByName(found.select(*rows.columns)), store.read(RESULTS)).select(*rows.columns)

    # One row for each sport and period reaches the driver.
    renamed = games.join(moved, "game_id", "left_semi").select(*FORECAST_PARTITIONS, "forecasts")
    if period_length:
        found = with_period(nameless(store.read(FORECASTS)), period_length[0]).join(by_key, "key", "left_semi")
        renamed = renamed.unionByName(found.select(*FORECAST_PARTITIONS, F.lit(1).cast("long").alias("forecasts")))
    periods = renamed.groupBy(*FORECAST_PARTITIONS).agg(F.sum("forecasts").alias("rows")).collect()
    if periods:
        rewrite_periods(store, [(p["sport"], p["ticker_period"]) for p in periods], change)
    settle_and_publish(store)
    return UnifyReport(sum(p["rows"] for p in periods), changed_results)

"""Late score corrections: days of a feed that are fetched again after their games were stored.

Each micro-batch adds the games it lists as finished to a table of listings, ``refetched_games``.
What a game looks like now follows from all its listings, not from the order in which they came, so a
batch that is late or runs again after a failure changes nothing.  Only the sport-days of changed games
are rewritten in the results table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.extract import completed_games
from scoreline.operators.matching import with_matched_id
from scoreline.operators.teams import alias_map, with_canonical
from scoreline.plans.settle import RESULTS, resettle_games_and_publish
from scoreline.schemas import RESULT_COLUMNS
from scoreline.session import materialize
from scoreline.sources.forecasts_table import forecast_games
from scoreline.sources.results_table import RESULT_PARTITIONS
from scoreline.sources.store import TableStore
from scoreline.streaming.ingest import has_progress, payload_stream, run_batches

LISTINGS = "refetched_games"
REFETCH_DDL = "refetch_id bigint, sport string, feed_date date, fetched_at timestamp, http_status bigint, payload string"
_GAME = ["sport", "game_date", "_c_home", "_c_away"]
_LISTED = ["fetched_at", "payload_id", "home_team", "away_team", "home_score", "away_score", "points_total", "location"]
_LISTING_DDL = (
    "sport string, game_date date, _c_home string, _c_away string, fetched_at timestamp, payload_id bigint, home_team string, "
    "away_team string, home_score bigint, away_score bigint, points_total bigint, location string, stored_at timestamp"
)


def _keyed(games: DataFrame, aliases: DataFrame) -> DataFrame:
    names = alias_map(aliases)
    return with_canonical(with_canonical(games, "home_team", "_c_home", names), "away_team", "_c_away", names)


def _latest(listings: DataFrame, columns: list[str]) -> DataFrame:
    return listings.groupBy(*_GAME).agg(F.max(F.struct(*columns)).alias("_g")).select(*_GAME, "_g.*")


def correct_results(store: TableStore, refetches: DataFrame, roster: DataFrame, aliases: DataFrame, as_of="2025-07-01") -> None:
    """Apply one batch of repeated fetches to the store's results and forecasts.

    A game's latest fetch that lists it as finished counts.  If it is later than every load of the stored
    game, all rows of the game take its scores and its time.  A game that was not stored is added as that
    fetch shows it, with the id its forecasts use.  Forecasts of these games are settled anew.
    """
    fetches = refetches.withColumnRenamed("refetch_id", "payload_id")
    games = completed_games(fetches, roster, as_of).join(fetches.select("payload_id", "fetched_at"), "payload_id")
    listed = _latest(_keyed(games, aliases), _LISTED)
    # The load time that a game had before its first correction decides about all later ones.
    before = store.read(LISTINGS).groupBy(*_GAME).agg(F.max("stored_at").alias("_before"), (F.count("*") > 0).alias("_seen"))
    stored = _keyed(store.read(RESULTS), aliases).groupBy(*_GAME).agg(F.max("inserted_at").alias("_stored"))
    stored_at = F.when(F.col("_seen"), F.col("_before")).otherwise(F.col("_stored")).alias("stored_at")
    listed = materialize(listed.join(before, _GAME, "left").join(stored, _GAME, "left").select(*_GAME, *_LISTED, stored_at))
    if listed.isEmpty():
        return
    store.append(LISTINGS, listed)

    known = store.read(LISTINGS).join(listed.select(*_GAME), _GAME, "left_semi")
    changed = materialize(_latest(known, [*_LISTED, "stored_at"]).where("stored_at IS NULL OR fetched_at > stored_at"))
    if changed.isEmpty():
        return
    added = with_matched_id(changed.where("stored_at IS NULL"), forecast_games(store), aliases, own_dates=True)
    added = added.withColumn("inserted_at", F.col("fetched_at")).withColumn("game_id", F.col("matched_id"))

    days = store.read(RESULTS).join(changed.select("sport", "game_date").distinct(), ["sport", "game_date"], "left_semi")
    fetched = changed.select(*_GAME, F.struct("home_score", "away_score", "points_total", F.col("fetched_at").alias("inserted_at"), "stored_at").alias("_new"))
    rows = _keyed(days, aliases).join(fetched, _GAME, "left").where("_new IS NULL OR _new.stored_at IS NOT NULL")
    for column in ("home_score", "away_score", "points_total", "inserted_at"):
        rows = rows.withColumn(column, F.when(F.col("_new").isNull(), F.col(column)).otherwise(F.col(f"_new.{column}")))
    kept = rows.select(*RESULT_COLUMNS, F.col("_new").isNotNull().alias("_changed"))
    rows = materialize(kept.unionByName(added.select(*RESULT_COLUMNS, F.lit(True).alias("_changed"))))
    store.replace_partitions(RESULTS, rows.drop("_changed"), [])
    resettle_games_and_publish(store, rows.where("_changed AND game_id IS NOT NULL").select("game_id").distinct())
    store.remove_superseded()  # a stream would pile up a version with each batch


def stream_score_corrections(
    spark: SparkSession,
    refetch_source: str,
    store: TableStore,
    roster: DataFrame,
    aliases: DataFrame,
    checkpoint: str,
    as_of="2025-07-01",
    available_now: bool = True,
):
    """Start (and with ``available_now`` run to completion) the stream of corrections into the store's results."""
    if not store.exists(LISTINGS) and has_progress(spark, checkpoint):
        raise RuntimeError(f"{checkpoint} has progress, but the table {LISTINGS} is missing; corrections would be lost")
    store.create(LISTINGS, spark.createDataFrame([], _LISTING_DDL), partition_by=RESULT_PARTITIONS)
    if store.partition_by(RESULTS) != RESULT_PARTITIONS or store.is_adopted(RESULTS):
        store.publish(RESULTS, store.read(RESULTS), partition_by=RESULT_PARTITIONS)
    stream = payload_stream(spark, refetch_source, REFETCH_DDL)
    return run_batches(stream, lambda batch, _: correct_results(store, batch, roster, aliases, as_of), checkpoint, available_now)

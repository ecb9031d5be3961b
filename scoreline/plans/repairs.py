"""Repairs of stored results: id re-linking and replacement of whole dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.matching import fill_game_ids, merge_game_ids, rebuild_game_ids, with_matched_id
from scoreline.operators.quality import with_validation
from scoreline.operators.teams import alias_map, with_canonical
from scoreline.plans.settle import resettle_and_publish
from scoreline.schemas import RESULT_COLUMNS
from scoreline.sources.feeds import read_game_json
from scoreline.sources.forecasts_table import forecast_games
from scoreline.sources.results_table import replace_dates_in_place, same_row_count
from scoreline.session import materialize
from scoreline.sources.store import TableStore

RESULTS = "game_results"

REPAIR_MODES = ("rebuild", "merge", "fill")


def repair_game_ids(store: TableStore, aliases: DataFrame, mode: str = "rebuild", on_date="2025-02-09"):
    """Re-link stored results to forecast ids and republish them; returns (rows, changed count).

    ``rebuild`` recomputes every id (an unmatched game loses its id), ``merge``
    overwrites only matched ids, ``fill`` fills missing ids of one date.
    """
    if mode not in REPAIR_MODES:
        raise ValueError(f"mode must be one of {REPAIR_MODES}")
    results = store.read(RESULTS)
    forecasts = forecast_games(store)
    if mode == "rebuild":
        new = rebuild_game_ids(results, forecasts, aliases)
    elif mode == "merge":
        new = merge_game_ids(results, forecasts, aliases).drop("changed")
    else:
        new = fill_game_ids(results, forecasts, aliases, on_date)
    new = materialize(new.select(*RESULT_COLUMNS))
    changed = changed_rows(results, new)
    publish_results(store, new)
    return store.read(RESULTS), changed


def changed_rows(before: DataFrame, after: DataFrame) -> int:
    """Rows of ``after`` that differ from ``before``, comparing them as multisets.

    The repairs keep every column but the id, so a row changed exactly when its
    id differs from the stored one; results are game grain, small next to the
    forecasts.
    """
    cols = list(RESULT_COLUMNS)
    old = before.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(c).alias(f"_o_{c}") for c in cols], F.col("_n").alias("_o_n")
    )
    new = after.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    cond = [F.col(f"_o_{c}").eqNullSafe(F.col(c)) for c in cols]
    same = old.join(new, cond, "inner").agg(F.sum(F.least("_o_n", "_n")).alias("same")).first()["same"]
    return int(after.count() - (same or 0))


def publish_results(store: TableStore, rows: DataFrame) -> int:
    """Republish the results table with ``rows``, checked to keep the row count."""
    expected = store.read(RESULTS).count()
    return store.publish(RESULTS, rows.select(*RESULT_COLUMNS), check=same_row_count(expected))


def corrected_games(batches: DataFrame, aliases: DataFrame, forecasts: DataFrame, sport: str, dates, load_time):
    """Valid uploaded records of ``sport`` on ``dates``, one per canonical key, as result rows."""
    listed = [F.lit(d).cast("date") for d in dates]
    records = read_game_json(batches).where(F.col("record").isNotNull())
    rows = with_validation(records.join(batches.select("batch_id", "uploaded_at"), "batch_id"))
    rows = rows.where(F.col("valid") & (F.col("sport") == sport) & F.col("game_date").isin(listed))
    amap = alias_map(aliases)
    rows = with_canonical(rows, "home_team", "_c_home", amap)
    rows = with_canonical(rows, "away_team", "_c_away", amap)
    firsts = rows.groupBy("sport", "game_date", "_c_home", "_c_away").agg(
        F.min(
            F.struct(
                "uploaded_at", "batch_id", "position", "home_team", "away_team", "home_score", "away_score",
                "points_total", "location",
            )
        ).alias("_f")
    )
    games = firsts.select(
        "sport",
        "game_date",
        F.col("_f.home_team").alias("home_team"),
        F.col("_f.away_team").alias("away_team"),
        F.col("_f.home_score").alias("home_score"),
        F.col("_f.away_score").alias("away_score"),
        F.col("_f.points_total").alias("points_total"),
        F.col("_f.location").alias("location"),
        F.lit(load_time).cast("timestamp").alias("inserted_at"),
    )
    matched = with_matched_id(games, forecasts, aliases, own_dates=True)
    return matched.select(*[c for c in RESULT_COLUMNS if c != "game_id"], F.col("matched_id").alias("game_id"))


def fix_result_dates(
    store: TableStore, batches: DataFrame, aliases: DataFrame, sport: str, dates, load_time, compat: bool = False
) -> DataFrame:
    """Replace the listed dates of one sport with corrected games and resettle their forecasts."""
    fresh = corrected_games(batches, aliases, forecast_games(store), sport, dates, load_time)
    replace_dates_in_place(store, sport, dates, fresh)
    resettle_and_publish(store, dates, compat)
    return store.read(RESULTS)

"""Continuous intake of forecasts: each stored once, settled at once if its game is over.

Copies of a forecast have the same ticker, so they belong in the same partition: a micro-batch looks for its
forecasts only in the partitions that it adds to.  That makes a replayed batch add nothing.  The game
index is written after the forecasts; a run that died in between is made up for by the first batch of the next
run, which is the same batch again and counts its partitions anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.operators.settlement import settle_forecasts
from scoreline.session import materialize
from scoreline.sources.forecasts_table import FORECASTS, create_forecasts, add_forecasts, index_periods, stored_copies
from scoreline.sources.store import TableStore
from scoreline.sources.tables import TABLE_COLUMNS
from scoreline.streaming.ingest import has_progress, payload_stream, run_batches

FORECAST_DDL = ", ".join(f"{n} {t}" for n, t in TABLE_COLUMNS["forecasts"])


def stream_forecast_intake(
    spark: SparkSession, source: str, store: TableStore, results: DataFrame, checkpoint: str, available_now: bool = True
):
    """Start (and with ``available_now`` run to completion) the intake of the forecasts at ``source``.

    The store's ``forecasts`` end up with one row per forecast_id, in whatever order rows arrive and however often;
    its ``forecast_games`` list their games.  Every forecast needs a forecast_id.
    """
    if not store.exists(FORECASTS) and has_progress(spark, checkpoint):
        raise RuntimeError(f"{checkpoint} has progress, but the table {FORECASTS} is missing; its forecasts would be lost")
    create_forecasts(store, spark.createDataFrame([], FORECAST_DDL))
    first = True

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        nonlocal first
        arrived = batch.dropDuplicates(["forecast_id"])
        stored, periods = stored_copies(store, arrived)
        new = materialize(settle_forecasts(arrived.join(stored, "forecast_id", "left_anti"), results))
        if not new.isEmpty():
            add_forecasts(store, new)
        if first:
            index_periods(store, periods)
            first = False

    return run_batches(payload_stream(spark, source, FORECAST_DDL), load_batch, checkpoint, available_now)

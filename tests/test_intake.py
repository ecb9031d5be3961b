"""The forecast intake in several batches, with repeats, restarts and a death between its two writes."""

import os

from pyspark.sql import functions as F

from scoreline.operators.matching import forecast_game_index
from scoreline.operators.settlement import settle_forecasts
from scoreline.session import new_run_folder
from scoreline.sources.forecasts_table import FORECAST_GAMES, FORECASTS
from scoreline.sources.store import TableStore
from scoreline.sources.tables import Tables
from scoreline.streaming import intake


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_forecast_is_stored_once_and_restarts_lose_none(spark, monkeypatch):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    folder = new_run_folder(spark, "intake")
    store, source = TableStore(spark, f"{folder}/store"), f"{folder}/arriving"
    part = F.pmod(F.xxhash64("forecast_id"), F.lit(3))

    def run():
        intake.stream_forecast_intake(spark, source, store, t.game_results, f"{folder}/checkpoint")

    t.forecasts.where(part == 0).coalesce(1).write.parquet(source)
    run()
    t.forecasts.where(part == 1).coalesce(1).write.mode("append").parquet(source)

    # The second batch dies once its forecasts are stored, before their games reach the index.
    def die(name, rows, append=store.append):
        if name == FORECAST_GAMES:
            raise RuntimeError("executor lost")
        append(name, rows)

    with monkeypatch.context() as patched:
        patched.setattr(store, "append", die)
        try:
            run()
        except Exception as error:
            assert "executor lost" in str(error)
        else:
            raise AssertionError("the batch should have failed")
    run()
    t.forecasts.where(part != 0).coalesce(1).write.mode("append").parquet(source)  # a third arrives for the second time
    run()

    expected = settle_forecasts(t.forecasts.dropDuplicates(["forecast_id"]), t.game_results)
    assert _rows(store.read(FORECASTS)) == _rows(expected)
    assert _rows(forecast_game_index(store.read(FORECAST_GAMES), t.team_aliases)) == _rows(forecast_game_index(t.forecasts, t.team_aliases))
    counted = store.read(FORECAST_GAMES).agg(F.sum("forecasts")).first()[0]
    assert counted == store.read(FORECASTS).where("game_id IS NOT NULL").count()

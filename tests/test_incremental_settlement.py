"""Stored forecasts by partition: what a load or a settlement rewrites, and what the game index tells."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scoreline import runs
from scoreline.operators import coverage, extract, matching, settlement
from scoreline.plans import loading
from scoreline.plans.settle import resettle_and_publish, settle_and_publish
from scoreline.schemas import RESULT_COLUMNS, SETTLED_COLUMNS
from scoreline.session import new_run_folder
from scoreline.sources import forecasts_table, results_table
from scoreline.sources.forecasts_table import add_forecasts, coverage_of_games, forecast_games
from scoreline.sources.store import CheckFailed, TableStore
from scoreline.sources.tables import Tables

DAY = "2023-10-22"
LOAD_TIME = dt.datetime(2025, 7, 1, 6, 0)


def _rows(df, *columns):
    return sorted(map(str, df.select(*columns).collect()))


def _files(store):
    return set(store.read("forecasts").inputFiles())


@pytest.fixture(scope="module")
def without_day(spark, sf_dir):
    """A settled store whose results lack one day, and the folder's tables."""
    t = Tables(spark, sf_dir)
    store = TableStore(spark, new_run_folder(spark, "incremental"))
    store.create("game_results", t.game_results.where(F.col("game_date") != DAY), results_table.RESULT_PARTITIONS)
    store.create("forecasts", t.forecasts)
    settle_and_publish(store)
    return store, t


def test_loading_a_day_leaves_other_forecasts_in_place(spark, without_day):
    store, t = without_day
    before, known = _files(store), store.read("game_results").count()
    args = (spark, store, t.feed_payloads, t.team_roster, t.team_aliases)
    result = loading.daily_update(*args, new_run_folder(spark, "day"), LOAD_TIME, day=DAY)
    assert result.inserted > 0 and store.read("game_results").count() == known + result.inserted
    after = _files(store)
    assert 0 < len(after - before) <= 6 and len(after & before) >= len(before) - 6
    whole = settlement.settle_forecasts(t.forecasts, store.read("game_results"))
    assert _rows(store.read("forecasts"), "forecast_id", *SETTLED_COLUMNS) == _rows(whole, "forecast_id", *SETTLED_COLUMNS)
    assert store.read("forecasts").columns == whole.columns
    assert coverage_of_games(forecast_games(store)).first() == coverage.settlement_coverage(store.read("forecasts")).first()

    # The run history has each run once, also if the job is repeated with its load time.
    loading.daily_update(*args, new_run_folder(spark, "day"), LOAD_TIME, day=DAY)
    history = store.read("run_outcomes")
    assert history.count() == 3 and history.agg(F.sum("inserted")).first()[0] == result.inserted
    assert _files(store) == after


def test_an_interrupted_load_is_settled_by_the_next(spark, without_day):
    store, t = without_day
    game = forecast_games(store).where("open_cells > 0 AND game_date IS NOT NULL").orderBy("game_id").first()
    # A made-up result, appended as by a load that died before it settled.
    row = (game.sport, game.game_date, game.team_home, game.team_away, 3, 2, 5, "Hall", LOAD_TIME, game.game_id)
    store.append("game_results", spark.createDataFrame([row], store.schema("game_results")))
    result = loading.daily_update(spark, store, t.feed_payloads, t.team_roster, t.team_aliases, new_run_folder(spark, "next"), LOAD_TIME, day="2024-07-20")
    assert result.inserted == 0 and result.settlement.filled_cells > 0
    own = store.read("forecasts").where(F.col("game_id") == game.game_id)
    assert own.where("actual_team_home_points IS NULL").isEmpty()


def test_rows_with_points_but_no_home_points_are_filled(spark, sf_dir):
    t = Tables(spark, sf_dir)
    store = TableStore(spark, new_run_folder(spark, "partial"))
    game = settlement.result_by_game(t.game_results).first()._res_game_id
    one = t.forecasts.where(F.col("game_id").isNotNull()).limit(1).withColumn("game_id", F.lit(game))
    filled = {c: F.lit(1).cast("long") for c in SETTLED_COLUMNS if c != "actual_team_home_points"}
    store.create("forecasts", one.withColumns(filled | {"actual_team_home_points": F.lit(None).cast("long")}))
    store.create("game_results", t.game_results)
    assert settle_and_publish(store).filled_cells == 1
    assert store.read("forecasts").first().actual_team_home_points is not None


def test_resettling_dates_rewrites_their_partitions(spark, without_day):
    store, t = without_day
    expected = settlement.resettle_dates(store.read("forecasts"), store.read("game_results"), ["2025-02-09"])
    expected, before = _rows(expected, "forecast_id", *SETTLED_COLUMNS), _files(store)
    resettle_and_publish(store, ["2025-02-09"])
    assert _rows(store.read("forecasts"), "forecast_id", *SETTLED_COLUMNS) == expected
    assert len(before & _files(store)) >= len(before) - 6


@pytest.mark.parametrize("daily_from", [0, 100_000_000])
def test_new_forecasts_join_the_index(spark, sf_dir, monkeypatch, daily_from):
    monkeypatch.setattr(forecasts_table, "DAILY_FROM", daily_from)
    t = Tables(spark, sf_dir)
    store = TableStore(spark, new_run_folder(spark, "new"))
    recent = t.forecasts.where("sport = 'nfl' AND created_at >= '2025-01-20'")
    old = recent.where("created_at < '2025-02-01'")
    store.create("game_results", t.game_results)
    store.create("forecasts", old)
    settle_and_publish(store)
    add_forecasts(store, recent.exceptAll(old))
    settle_and_publish(store)
    assert store.read("forecasts").count() == recent.count()
    whole = settlement.settle_forecasts(recent, t.game_results)
    assert _rows(store.read("forecasts"), "forecast_id", *SETTLED_COLUMNS) == _rows(whole, "forecast_id", *SETTLED_COLUMNS)
    index = matching.forecast_game_index(forecast_games(store), t.team_aliases)
    assert _rows(index, *index.columns) == _rows(matching.forecast_game_index(recent, t.team_aliases), *index.columns)


def test_failed_replacement_keeps_all_rows(spark, sf_dir):
    results = Tables(spark, sf_dir).game_results.where("sport = 'nfl'")
    store = TableStore(spark, new_run_folder(spark, "failed"))
    store.create("game_results", results, results_table.RESULT_PARTITIONS)
    before = _rows(store.read("game_results"), *RESULT_COLUMNS)
    with pytest.raises(CheckFailed):
        store.replace_partitions("game_results", results.limit(3), check=lambda staged: False)
    assert _rows(store.read("game_results"), *RESULT_COLUMNS) == before


def test_superseded_versions_can_be_removed(spark):
    store = TableStore(spark, new_run_folder(spark, "versions"))
    for n in range(4):
        store.publish("numbers", spark.range(n, n + 2))
    assert store.remove_superseded() == 3 and store.remove_superseded() == 0
    assert _rows(store.read("numbers"), "id") == ["Row(id=3)", "Row(id=4)"]


def test_exported_games_load_back(spark, sf_dir):
    t = Tables(spark, sf_dir)
    results = t.game_results.where("sport = 'nfl' AND game_date >= '2025-01-01'")
    folder = f"{new_run_folder(spark, 'export')}/games"
    runs.feeds.write_game_json(results, folder)
    store = TableStore(spark, new_run_folder(spark, "import"))
    loaded = loading.load_game_folder(spark, store, folder, t.forecasts, t.team_aliases, f"{store.root}/_run", LOAD_TIME)
    key = ["sport", "game_date", "home_team", "away_team"]
    assert loaded.outcomes.isEmpty() and loaded.inserted > 0
    assert loaded.dispositions.where("disposition = 'error'").isEmpty()
    games = runs.quality.dedupe_results(results, t.team_aliases)
    assert loaded.inserted == games.select("sport", "game_date").join(games.select(*key), ["sport", "game_date"], "left_semi").count()


def test_catch_up_loads_days_after_the_last_game(spark, sf_dir):
    t = Tables(spark, sf_dir)
    game = extract.completed_games(t.feed_payloads, t.team_roster, "2025-07-01").orderBy("game_date", "sport", "home_team").first()
    store = TableStore(spark, new_run_folder(spark, "behind"))
    # One stored game of the sport, made up, a week before the first that the feed has.
    before = (game.sport, game.game_date - dt.timedelta(days=7), "A", "B", 1, 2, 3, "Hall", LOAD_TIME, None)
    store.create("game_results", spark.createDataFrame([before], t.game_results.schema), results_table.RESULT_PARTITIONS)
    store.create("forecasts", t.forecasts)
    args = (spark, store, t.feed_payloads, t.team_roster, t.team_aliases)
    result = loading.catch_up(*args, new_run_folder(spark, "catchup"), LOAD_TIME, end=game.game_date)
    days = result.outcomes.collect()
    assert result.inserted > 0 and len(days) == 7 and {r.sport for r in days} == {game.sport}
    assert result.reports["sport_freshness"].first().last_date == game.game_date
    summary = runs.reports.run_summary(store.read("run_outcomes")).where(F.col("sport") == game.sport).first()
    assert (summary.runs, summary.inserted) == (7, result.inserted)


def test_last_week_and_chosen_sports(spark, sf_dir):
    rows = runs.backfill(spark, sf_dir, season=None, as_of="2023-01-20", sports=("nhl",)).collect()
    assert {r.sport for r in rows} == {"nhl"} and [r.feed_date for r in rows] == [dt.date(2023, 1, d) for d in range(13, 20)]

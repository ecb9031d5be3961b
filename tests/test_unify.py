"""One id for each game, on small rows made up for the tests."""

import datetime as dt

from scoreline.operators.matching import forecast_game_index
from scoreline.plans.unify import unify_game_ids
from scoreline.session import new_run_folder
from scoreline.sources.forecasts_table import FORECAST_GAMES, FORECASTS, add_forecasts, forecast_games
from scoreline.sources.store import TableStore
from scoreline.sources.tables import TABLE_COLUMNS
from scoreline.streaming.intake import FORECAST_DDL

RESULT_DDL = ", ".join(f"{n} {t}" for n, t in TABLE_COLUMNS["game_results"])
AT = dt.datetime(2025, 1, 1)


def _forecast(number, game_id, day, away="Owls", home="Bears"):
    values = {
        "forecast_id": f"f{number}", "sport": "nba", "game_id": game_id, "event_ticker": f"NBA-{day}OWLBEA", "market_ticker": "m", "team_away": away,
        "team_home": home, "model_team_home_winner_bet": 1, "created_at": AT, "model_home_win_prob": 0.5,
    }
    return tuple(values.get(name) for name, _ in TABLE_COLUMNS["forecasts"])


def _result(day, game_id, away="Owls", home="Bears"):
    return ("nba", dt.date(2025, 1, day), home, away, 90, 80, 170, "Hall", AT, game_id)


def _store(spark, forecasts, results):
    store = TableStore(spark, new_run_folder(spark, "test"))
    store.create(FORECASTS, spark.createDataFrame(forecasts, FORECAST_DDL))
    store.create("game_results", spark.createDataFrame(results, RESULT_DDL))
    return store


def _ids(store):
    return {r.forecast_id: r.game_id for r in store.read(FORECASTS).collect()}


def test_ids_are_joined_over_chains_of_ids_and_keys(spark):
    aliases = spark.createDataFrame([("The Owls", "Owls", "nba")], "alias string, canonical string, sport string")
    forecasts = [
        _forecast(1, "c", "25JAN02"), _forecast(2, "b", "25JAN02", away="The Owls"),  # one key, under an alias
        _forecast(3, "b", "25JAN03"), _forecast(4, "a", "25JAN03"),  # the id b leads to a second key
        _forecast(5, None, "25JAN02"), _forecast(6, "c", "25XXX02"), _forecast(7, None, "25XXX02"),
        _forecast(8, "d", "25JAN09"), _forecast(9, None, "25JAN10"),
    ]
    results = [_result(2, "c"), _result(9, "old"), _result(10, "alone"), _result(20, None)]
    store = _store(spark, forecasts, results)
    report = unify_game_ids(store, aliases)
    assert _ids(store) == {"f1": "a", "f2": "a", "f3": "a", "f4": "a", "f5": "a", "f6": "a", "f7": None, "f8": "d", "f9": None}
    assert {r.game_date.day: r.game_id for r in store.read("game_results").collect()} == {2: "a", 9: "d", 10: "alone", 20: None}
    assert (report.changed_forecasts, report.changed_results) == (5, 2)
    settled = {r.forecast_id for r in store.read(FORECASTS).where("actual_team_home_points = 90").collect()}
    assert settled == {"f1", "f2", "f3", "f4", "f5", "f6", "f8"}

    versions = store.version(FORECASTS), store.version("game_results")
    again = unify_game_ids(store, aliases)
    assert (again.changed_forecasts, again.changed_results) == (0, 0)
    assert (store.version(FORECASTS), store.version("game_results")) == versions
    index = {(r.game_id, r.game_date) for r in forecast_game_index(store.read(FORECAST_GAMES), aliases).collect()}
    assert index == {("a", dt.date(2025, 1, 2)), ("a", dt.date(2025, 1, 3)), ("d", dt.date(2025, 1, 9))}


def test_a_run_that_died_after_the_results_is_completed(spark):
    aliases = spark.createDataFrame([], "alias string, canonical string, sport string")
    store = _store(spark, [_forecast(1, "b", "25JAN02"), _forecast(2, "a", "25JAN02")], [_result(2, "a")])
    assert unify_game_ids(store, aliases).changed_results == 0
    assert set(_ids(store).values()) == {"a"}


def test_only_partitions_with_a_changed_id_are_rewritten(spark):
    aliases = spark.createDataFrame([], "alias string, canonical string, sport string")
    store = _store(spark, [_forecast(1, "b", "25JAN02"), _forecast(2, "c", "25FEB02"), _forecast(3, "e", "25MAR02")], [_result(2, "b")])
    unify_game_ids(store, aliases)

    def files():
        return {r.forecast_id: r.file for r in store.read_partitions(FORECASTS, [("nba", f"2025-0{m}") for m in (1, 2, 3)]).selectExpr("forecast_id", "_metadata.file_path file").collect()}

    before = files()
    new = spark.createDataFrame([_forecast(4, "d", "25MAR02")], FORECAST_DDL)
    add_forecasts(store, new)
    unify_game_ids(store, aliases)
    after = files()
    assert _ids(store) == {"f1": "b", "f2": "c", "f3": "d", "f4": "d"}
    assert {k for k in before if before[k] != after[k]} == {"f3"}
    assert forecast_games(store).count() == 3


def test_empty_tables(spark):
    aliases = spark.createDataFrame([], "alias string, canonical string, sport string")
    store = _store(spark, [], [])
    report = unify_game_ids(store, aliases)
    assert (report.changed_forecasts, report.changed_results) == (0, 0) and not _ids(store)

"""Every query that has an SQL statement returns what that SQL returns, on two data folders."""

import pytest

from scoreline import oracles, runs
from tests.compare import assert_close, assert_same, duck

ORACLES = oracles.oracle_sql()

# Queries whose output order is part of their definition, with their sort keys.
ORDERED = {
    "sync_health": ["game_date", "game_id"],
    "forecast_rows_per_game": ["game_date", "game_id"],
    "markets_per_game": ["game_date", "game_id"],
    "accuracy_by_date": ["game_date"],
    "accuracy_by_game": ["model_accuracy", "game_id"],
    "preview_settlement": ["game_id", "market_ticker", "forecast_id"],
    "preview_grades": ["game_id", "market_ticker", "forecast_id"],
    "results_profile": ["sport"],
    "sport_freshness": ["sport"],
    "daily_counts": ["sport", "game_date"],
    "missing_dates": ["sport", "day"],
    "run_summary": ["sport"],
    "backfill_summary": ["sport"],
    "latest_results": ["game_date", "inserted_at", "sport", "home_team", "away_team"],
    "latest_matched_results": ["game_date", "inserted_at", "sport", "home_team", "away_team"],
    "settled_sample": ["game_id", "market_ticker", "forecast_id"],
    "games_by_date": ["home_team", "away_team"],
    "id_status_by_date": ["game_date", "home_team", "away_team"],
    "match_report": ["game_date", "home_team", "away_team", "inserted_at"],
    "load_game_files": ["batch_id"],
    "append_results": ["batch_id", "position"],
    "backfill": ["sport", "feed_date"],
    "daily_update": ["sport", "feed_date"],
    "catch_up": ["sport", "feed_date"],
}


# Queries that sum floating-point numbers, in whatever order Spark's tasks end.
FLOATING = {"forecaster_gap", "simulate_bankroll"}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql_statement(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(runs, name)(spark, data_dir)
    if name in FLOATING:
        assert_close(df, duck(data_dir), ORACLES[name])
    else:
        assert_same(df, duck(data_dir), ORACLES[name], order_by=ORDERED.get(name))

"""Column layouts shared by the operators."""

from __future__ import annotations

SPORTS = ("nba", "nhl", "nfl")

FORECASTERS = ("model", "market")

RESULT_COLUMNS = (
    "sport",
    "game_date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "points_total",
    "location",
    "inserted_at",
    "game_id",
)

RESULT_DDL = (
    "sport string, game_date date, home_team string, away_team string, "
    "home_score bigint, away_score bigint, points_total bigint, location string, "
    "inserted_at timestamp, game_id string"
)

# The seven columns that settlement fills, in the order they end a forecasts row.
SETTLED_COLUMNS = (
    "actual_team_away_points",
    "actual_team_home_points",
    "actual_points_total",
    "actual_team_home_win",
    "actual_points_total_over",
    "model_bet_correct",
    "market_bet_correct",
)

# Fields of one game record, the layout of uploaded files and model responses.
RECORD_FIELDS = (
    "game_date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "points_total",
    "location",
    "game_status",
)

OUTCOME_DDL = (
    "sport string, feed_date date, status string, inserted bigint, skipped bigint, errors bigint"
)


def winner_pick(forecaster: str) -> str:
    return f"{forecaster}_team_home_winner_bet"


def over_pick(forecaster: str) -> str:
    return f"{forecaster}_points_total_over_bet"


def grade_column(forecaster: str) -> str:
    return f"{forecaster}_bet_correct"

"""Settlement: copy results onto forecast rows, set outcome flags, grade picks.

A forecast row's game is its ``game_id``; the game's result is the stored
result row with that id loaded last (latest ``inserted_at``, ties to the greater
home then away score).  Each settled column keeps a stored non-NULL value and is
otherwise filled from the result, so settling twice changes nothing.

Scale: results are reduced to one row per id by partial aggregation, then
joined to the forecasts, the largest table.  The game-grain side is broadcast
only after a size check; otherwise the join is salted, so a game that holds a
large share of all forecasts is spread over many tasks.

``compat=True`` reproduces the older behaviour in which a missing operand
(unplayed game, no line) produced 0 instead of NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions.joins import fits, salted_left_join
from scoreline.schemas import FORECASTERS, SETTLED_COLUMNS, grade_column, over_pick, winner_pick

# Tasks the forecasts of one game are spread over when the results are too many to broadcast.
RESULT_SALTS = 32

RES_HOME = "_res_home"
RES_AWAY = "_res_away"
RES_DATE = "_res_date"
HAS_RESULT = "_has_result"


def result_by_game(results: DataFrame) -> DataFrame:
    """One result per non-NULL game id: the latest load, ties to greater home then away score."""
    best = (
        results.where(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(F.max(F.struct("inserted_at", "home_score", "away_score", "game_date")).alias("_r"))
    )
    return best.select(
        F.col("game_id").alias("_res_game_id"),
        F.col("_r.home_score").alias(RES_HOME),
        F.col("_r.away_score").alias(RES_AWAY),
        F.col("_r.game_date").alias(RES_DATE),
        F.lit(True).alias(HAS_RESULT),
    )


def with_result(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Forecast rows with their game's result columns (NULL when there is none).

    Small result sides are broadcast.  Otherwise the join is salted: each
    forecast row takes a salt from a hash of its own columns and every result
    row is repeated once per salt, so the forecasts of one popular game spread
    over ``RESULT_SALTS`` tasks.
    """
    res = result_by_game(results)
    # At most one row per stored result with an id: counting those bounds the side.
    if fits(res, rows_of=results.where(F.col("game_id").isNotNull()).select("game_id")):
        joined = forecasts.join(F.broadcast(res), forecasts["game_id"] == res["_res_game_id"], "left")
    else:
        salt = F.xxhash64("forecast_id", "market_ticker", "created_at")
        joined = salted_left_join(forecasts, res, "game_id", "_res_game_id", RESULT_SALTS, salt)
    joined = joined.drop("_res_game_id")
    return joined.withColumn(HAS_RESULT, F.coalesce(F.col(HAS_RESULT), F.lit(False)))


def _zero_if(compat: bool, value: Column) -> Column:
    return F.coalesce(value, F.lit(0).cast("long")) if compat else value


def computed_home_win(compat: bool) -> Column:
    home, away = F.col(RES_HOME), F.col(RES_AWAY)
    return _zero_if(compat, F.when(home.isNotNull() & away.isNotNull(), (home > away).cast("long")))


def computed_over(compat: bool) -> Column:
    total = F.col(RES_HOME) + F.col(RES_AWAY)
    line = F.col("points_total_over")
    return _zero_if(compat, F.when(total.isNotNull() & line.isNotNull(), (total > line).cast("long")))


def computed_grade(forecaster: str, compat: bool) -> Column:
    """Grade of one forecaster's pick; the first matching rule applies.

    Home-winner pick 1: 1 if home > away else 0.  Otherwise over pick 1: 1 if
    total > line; over pick 0: 1 if total <= line.  Otherwise NULL, so an away
    pick alone is never graded.  A missing operand gives NULL (0 in compat).
    """
    home, away = F.col(RES_HOME), F.col(RES_AWAY)
    total = home + away
    line = F.col("points_total_over")
    known_score = home.isNotNull() & away.isNotNull()
    known_line = total.isNotNull() & line.isNotNull()
    win = _zero_if(compat, F.when(known_score, (home > away).cast("long")))
    over = _zero_if(compat, F.when(known_line, (total > line).cast("long")))
    under = _zero_if(compat, F.when(known_line, (total <= line).cast("long")))
    wp, op = F.col(winner_pick(forecaster)), F.col(over_pick(forecaster))
    return F.when(wp == 1, win).when(op == 1, over).when(op == 0, under)


def computed_settlement(compat: bool) -> dict[str, Column]:
    """The value each settled column takes when its stored value is NULL."""
    home, away = F.col(RES_HOME), F.col(RES_AWAY)
    values = {
        "actual_team_away_points": away,
        "actual_team_home_points": home,
        "actual_points_total": home + away,
        "actual_team_home_win": computed_home_win(compat),
        "actual_points_total_over": computed_over(compat),
    }
    for f in FORECASTERS:
        values[grade_column(f)] = computed_grade(f, compat)
    return values


def settle_with_result(
    forecasts: DataFrame, results: DataFrame, compat: bool = False, resettle_dates=None
) -> DataFrame:
    """Settled forecasts plus the helper result columns (``_res_*``, ``_has_result``).

    With ``resettle_dates``, rows whose result falls on a listed date take the
    recomputed values even where a value was stored.
    """
    joined = with_result(forecasts, results)
    values = computed_settlement(compat)
    if resettle_dates:
        listed = F.coalesce(
            F.col(RES_DATE).isin([F.lit(d).cast("date") for d in resettle_dates]), F.lit(False)
        )
    else:
        listed = F.lit(False)
    settled = {
        c: F.when(listed, values[c]).otherwise(F.coalesce(F.col(c), values[c])).cast("long")
        for c in SETTLED_COLUMNS
    }
    base = [c for c in forecasts.columns if c not in SETTLED_COLUMNS]
    helpers = [RES_HOME, RES_AWAY, RES_DATE, HAS_RESULT]
    return joined.select(*base, *[settled[c].alias(c) for c in SETTLED_COLUMNS], *helpers)


def open_cells() -> Column:
    """How many settled columns of a forecast row are NULL but would be filled once its game has a result."""
    line = F.col("points_total_over").isNotNull()
    fillable = {c: F.lit(True) for c in SETTLED_COLUMNS} | {"actual_points_total_over": line}
    for f in FORECASTERS:
        fillable[grade_column(f)] = (F.col(winner_pick(f)) == 1) | (F.col(over_pick(f)).isin(0, 1) & line)
    return sum((F.col(c).isNull() & F.coalesce(fillable[c], F.lit(False))).cast("long") for c in SETTLED_COLUMNS)


def settlement_delta(forecasts: DataFrame, results: DataFrame, compat: bool = False) -> DataFrame:
    """One row: forecast ``rows``, ``pending_rows`` and the settled cells a settlement would fill.

    Pending rows have a result but lack scores or a grade (the count the
    settlement job checks first).  ``filled_cells`` counts stored NULLs that
    would get a value, so a job can skip the rewrite when it is 0.  One pass
    over the forecasts.
    """
    joined = with_result(forecasts, results)
    values = computed_settlement(compat)
    missing = (
        F.col("actual_team_away_points").isNull()
        | F.col("model_bet_correct").isNull()
        | F.col("market_bet_correct").isNull()
    )
    filled = sum((F.col(c).isNull() & values[c].isNotNull()).cast("long") for c in SETTLED_COLUMNS)
    return joined.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(HAS_RESULT) & missing).alias("pending_rows"),
        F.coalesce(F.sum(filled), F.lit(0)).cast("long").alias("filled_cells"),
    )


def settle_forecasts(forecasts: DataFrame, results: DataFrame, compat: bool = False) -> DataFrame:
    """Every forecast row with the seven settled columns filled and moved to the end."""
    out = settle_with_result(forecasts, results, compat)
    return out.drop(RES_HOME, RES_AWAY, RES_DATE, HAS_RESULT)


def resettle_dates(forecasts: DataFrame, results: DataFrame, dates, compat: bool = False) -> DataFrame:
    """Settle, recomputing every settled column for games whose result is on ``dates``."""
    out = settle_with_result(forecasts, results, compat, resettle_dates=list(dates))
    return out.drop(RES_HOME, RES_AWAY, RES_DATE, HAS_RESULT)


def settle_scores(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Forecast rows with away, home and total points copied from the result."""
    out = settle_with_result(forecasts, results)
    return out.select(
        "forecast_id", "game_id", "actual_team_away_points", "actual_team_home_points", "actual_points_total"
    )


def settle_outcomes(forecasts: DataFrame, results: DataFrame, compat: bool = False) -> DataFrame:
    """Forecast rows with the home-win and over flags set from the result and the row's line."""
    out = settle_with_result(forecasts, results, compat)
    return out.select(
        "forecast_id", "game_id", "points_total_over", "actual_team_home_win", "actual_points_total_over"
    )


def grade_bets(forecasts: DataFrame, results: DataFrame, compat: bool = False) -> DataFrame:
    """Forecast rows with both forecasters' grades, stored grades kept."""
    out = settle_with_result(forecasts, results, compat)
    return out.select("forecast_id", "game_id", "model_bet_correct", "market_bet_correct")


def preview_settlement(forecasts: DataFrame, results: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` unsettled rows that have a result, with proposed values; writes nothing."""
    joined = with_result(forecasts, results)
    rows = joined.where(F.col(HAS_RESULT) & F.col("actual_team_away_points").isNull())
    home, away = F.col(RES_HOME), F.col(RES_AWAY)
    return (
        rows.select(
            "forecast_id",
            "game_id",
            "market_ticker",
            F.col("actual_team_away_points").alias("stored_away"),
            F.col("actual_team_home_points").alias("stored_home"),
            away.alias("proposed_away"),
            home.alias("proposed_home"),
            (home + away).alias("proposed_total"),
            computed_home_win(False).alias("proposed_home_win"),
            computed_over(False).alias("proposed_over"),
        )
        .orderBy("game_id", "market_ticker", "forecast_id")
        .limit(n)
    )


def preview_grades(forecasts: DataFrame, results: DataFrame, n: int = 15) -> DataFrame:
    """Stored against recomputed grades for the first ``n`` settled rows that have a result."""
    joined = with_result(forecasts, results)
    rows = joined.where(F.col(HAS_RESULT) & F.col("actual_team_away_points").isNotNull())
    bet_type = (
        F.when(F.col("model_points_total_over_bet").isNotNull(), "over/under")
        .when(F.col("model_team_home_winner_bet") == 1, "team winner")
        .otherwise("none")
    )
    return (
        rows.select(
            "forecast_id",
            "game_id",
            "market_ticker",
            bet_type.alias("bet_type"),
            F.col("model_bet_correct").alias("stored_model"),
            computed_grade("model", False).alias("new_model"),
            F.col("market_bet_correct").alias("stored_market"),
            computed_grade("market", False).alias("new_market"),
        )
        .orderBy("game_id", "market_ticker", "forecast_id")
        .limit(n)
    )



def stale_results(results: DataFrame, settlements: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Games loaded again after their forecasts were last settled, with the stored values now wrong.

    Only games with settled forecasts and a logged settlement are listed, also those where the reload
    changed nothing.  The forecasts are reduced to one row per game before they meet the load times.
    """
    loads = results.groupBy("game_id").agg(F.max("inserted_at").alias("last_load"))
    settled = settlements.groupBy("game_id").agg(F.max("settled_at").alias("last_settled"))
    stale = loads.join(settled, "game_id").where("last_load > last_settled")

    rows = with_result(forecasts.where("actual_team_away_points is not null"), results.join(stale.select("game_id"), "game_id", "left_semi"))
    right_scores = F.col("actual_team_away_points").eqNullSafe(F.col(RES_AWAY)) & F.col("actual_team_home_points").eqNullSafe(F.col(RES_HOME))
    wrong_grade = F.lit(False)
    for f in FORECASTERS:
        stored = F.col(grade_column(f))
        wrong_grade = wrong_grade | (stored.isNotNull() & ~stored.eqNullSafe(computed_grade(f, compat=False)))
    games = rows.where(HAS_RESULT).groupBy("game_id").agg(
        F.count("*").alias("settled_rows"), F.count_if(~right_scores).alias("wrong_scores"), F.count_if(wrong_grade).alias("wrong_grades")
    )
    return stale.join(games, "game_id").select("game_id", "last_load", "last_settled", "settled_rows", "wrong_scores", "wrong_grades")

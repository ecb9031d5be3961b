-- Forecasts with the seven settled columns filled from their game's result where NULL.
@result_by_game,
joined AS (
    SELECT f.*, r.home_score AS r_home, r.away_score AS r_away, r.game_date AS r_date,
           r.game_id IS NOT NULL AS has_result,
           CASE WHEN r.home_score IS NULL THEN NULL WHEN r.home_score > r.away_score THEN 1 ELSE 0 END AS c_win,
           CASE WHEN r.home_score IS NULL OR f.points_total_over IS NULL THEN NULL
                WHEN r.home_score + r.away_score > f.points_total_over THEN 1 ELSE 0 END AS c_over,
           CASE WHEN r.home_score IS NULL OR f.points_total_over IS NULL THEN NULL
                WHEN r.home_score + r.away_score <= f.points_total_over THEN 1 ELSE 0 END AS c_under
    FROM forecasts f LEFT JOIN result_by_game r ON f.game_id = r.game_id
),
graded AS (
    SELECT *,
           CASE WHEN model_team_home_winner_bet = 1 THEN c_win
                WHEN model_points_total_over_bet = 1 THEN c_over
                WHEN model_points_total_over_bet = 0 THEN c_under END AS c_model,
           CASE WHEN market_team_home_winner_bet = 1 THEN c_win
                WHEN market_points_total_over_bet = 1 THEN c_over
                WHEN market_points_total_over_bet = 0 THEN c_under END AS c_market
    FROM joined
),
settled AS (
    SELECT forecast_id, sport, game_id, event_ticker, market_ticker, team_away, team_home, points_total_over,
           model_team_home_winner_bet, model_points_total_over_bet,
           market_team_home_winner_bet, market_points_total_over_bet,
           created_at, model_version, model_home_win_prob, market_home_price, note,
           coalesce(actual_team_away_points, r_away) AS actual_team_away_points,
           coalesce(actual_team_home_points, r_home) AS actual_team_home_points,
           coalesce(actual_points_total, r_away + r_home) AS actual_points_total,
           coalesce(actual_team_home_win, c_win) AS actual_team_home_win,
           coalesce(actual_points_total_over, c_over) AS actual_points_total_over,
           coalesce(model_bet_correct, c_model) AS model_bet_correct,
           coalesce(market_bet_correct, c_market) AS market_bet_correct,
           r_date, has_result
    FROM graded
)

WITH @settled_forecasts
SELECT forecast_id, sport, game_id, event_ticker, market_ticker, team_away, team_home, points_total_over,
       model_team_home_winner_bet, model_points_total_over_bet, market_team_home_winner_bet,
       market_points_total_over_bet, created_at, model_version, model_home_win_prob, market_home_price, note,
       CASE WHEN listed THEN r_away ELSE coalesce(actual_team_away_points, r_away) END AS actual_team_away_points,
       CASE WHEN listed THEN r_home ELSE coalesce(actual_team_home_points, r_home) END AS actual_team_home_points,
       CASE WHEN listed THEN r_away + r_home ELSE coalesce(actual_points_total, r_away + r_home) END AS actual_points_total,
       CASE WHEN listed THEN c_win ELSE coalesce(actual_team_home_win, c_win) END AS actual_team_home_win,
       CASE WHEN listed THEN c_over ELSE coalesce(actual_points_total_over, c_over) END AS actual_points_total_over,
       CASE WHEN listed THEN c_model ELSE coalesce(model_bet_correct, c_model) END AS model_bet_correct,
       CASE WHEN listed THEN c_market ELSE coalesce(market_bet_correct, c_market) END AS market_bet_correct
FROM (SELECT *, coalesce(r_date = DATE '2025-02-09', false) AS listed FROM graded)

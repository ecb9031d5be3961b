SELECT forecast_id, sport, game_id, event_ticker, market_ticker, team_away, team_home, points_total_over,
       model_team_home_winner_bet, model_points_total_over_bet, market_team_home_winner_bet,
       market_points_total_over_bet, created_at, model_version, model_home_win_prob, market_home_price, note,
       actual_team_away_points, actual_team_home_points, actual_points_total, actual_team_home_win,
       actual_points_total_over, model_bet_correct, market_bet_correct
FROM forecasts WHERE actual_team_away_points IS NOT NULL
ORDER BY game_id NULLS LAST, market_ticker, forecast_id
LIMIT 5

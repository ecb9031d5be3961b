SELECT count(*) AS pending_rows, count(DISTINCT game_id) AS pending_games
FROM forecasts
WHERE game_id IN (SELECT game_id FROM game_results WHERE game_id IS NOT NULL)
  AND (actual_team_away_points IS NULL OR model_bet_correct IS NULL OR market_bet_correct IS NULL)

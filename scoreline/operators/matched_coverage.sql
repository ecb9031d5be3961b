SELECT count(DISTINCT game_id) AS total_games,
       count(DISTINCT CASE WHEN actual_team_away_points IS NOT NULL THEN game_id END) AS with_actuals,
       count(DISTINCT CASE WHEN actual_team_away_points IS NULL THEN game_id END) AS without_actuals
FROM forecasts
WHERE game_id IN (SELECT game_id FROM game_results WHERE game_id IS NOT NULL)

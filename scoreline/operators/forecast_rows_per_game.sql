WITH games AS (
    SELECT game_id, max(game_date) AS game_date FROM game_results WHERE game_id IS NOT NULL GROUP BY game_id
)
SELECT g.game_id, g.game_date, count(*) AS forecast_rows,
       max(f.actual_team_away_points) AS max_stored_away,
       max(f.actual_team_away_points) IS NOT NULL AS has_actuals
FROM games g JOIN forecasts f ON f.game_id = g.game_id
GROUP BY g.game_id, g.game_date
ORDER BY g.game_date DESC, g.game_id

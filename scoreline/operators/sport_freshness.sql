SELECT sport, max(game_date) AS last_date, count(*) AS games, count(DISTINCT game_date) AS game_days
FROM game_results GROUP BY sport ORDER BY sport

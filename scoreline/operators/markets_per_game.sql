WITH games AS (SELECT DISTINCT game_id, game_date FROM game_results WHERE game_id IS NOT NULL)
SELECT g.game_id, g.game_date, count(DISTINCT f.market_ticker) AS markets
FROM games g LEFT JOIN forecasts f ON f.game_id = g.game_id
GROUP BY g.game_id, g.game_date
ORDER BY g.game_date DESC, g.game_id

SELECT sport, count(*) AS rows, min(game_date) AS first_date, max(game_date) AS last_date,
       count(DISTINCT (game_date, away_team, home_team)) AS matchups
FROM game_results GROUP BY sport
UNION ALL
SELECT 'all', count(*), min(game_date), max(game_date), count(DISTINCT (game_date, away_team, home_team))
FROM game_results
ORDER BY sport

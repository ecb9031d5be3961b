WITH last AS (
    SELECT sport, max(game_date) + 1 AS first_day FROM game_results
    WHERE sport IN ('nba', 'nhl', 'nfl') GROUP BY sport
)
SELECT l.sport, d::DATE AS feed_date
FROM last l, generate_series(l.first_day, DATE '2025-06-30', INTERVAL 1 DAY) g(d)
WHERE l.first_day <= DATE '2025-06-30'

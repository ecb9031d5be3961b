WITH days AS (
    SELECT s.sport, d::DATE AS day
    FROM (VALUES ('nba'), ('nhl'), ('nfl')) s(sport),
         generate_series(DATE '2025-03-01' - INTERVAL 30 DAY, DATE '2025-03-01' - INTERVAL 1 DAY, INTERVAL 1 DAY) g(d)
)
SELECT sport, day FROM days
WHERE dayofweek(day) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM game_results r WHERE r.sport = days.sport AND r.game_date = days.day)
ORDER BY sport, day DESC

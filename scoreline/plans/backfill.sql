WITH @scoreboard_games, @hockey_games, @alias_map,
planned AS (
    SELECT s.sport, d::DATE AS feed_date
    FROM (VALUES ('nba'), ('nhl'), ('nfl')) s(sport),
         generate_series(DATE '2024-10-01', DATE '2025-06-30', INTERVAL 1 DAY) g(d)
),
@feed_day_outcomes
SELECT sport, feed_date, status, inserted, skipped, errors FROM outcomes ORDER BY sport, feed_date

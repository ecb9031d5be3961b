WITH @scoreboard_games, @hockey_games, @alias_map,
last_stored AS (
    SELECT sport, max(game_date) + 1 AS first_day FROM game_results
    WHERE sport IN ('nba', 'nhl', 'nfl') GROUP BY sport
),
planned AS (
    SELECT l.sport, d::DATE AS feed_date
    FROM last_stored l, generate_series(l.first_day, DATE '2025-06-30', INTERVAL 1 DAY) g(d)
    WHERE l.first_day <= DATE '2025-06-30'
),
@feed_day_outcomes
SELECT sport, feed_date, status, inserted, skipped, errors FROM outcomes ORDER BY sport, feed_date

WITH @scoreboard_games, @hockey_games, @alias_map,
planned AS (SELECT s.sport, DATE '2025-06-30' AS feed_date FROM (VALUES ('nba'), ('nhl'), ('nfl')) s(sport)),
@feed_day_outcomes
SELECT sport, feed_date, status, inserted, skipped, errors FROM outcomes ORDER BY sport, feed_date

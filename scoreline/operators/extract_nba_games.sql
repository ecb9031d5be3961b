WITH @scoreboard_games
SELECT payload_id, event_index, sport, feed_date, fetched_at, state, home_team, away_team, home_score, away_score,
       location
FROM scoreboard_games
WHERE sport = 'nba' AND home_team IS NOT NULL AND away_team IS NOT NULL
  AND home_score IS NOT NULL AND away_score IS NOT NULL

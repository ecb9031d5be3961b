WITH @hockey_games
SELECT payload_id, event_index, sport, feed_date, fetched_at, state, home_team, away_team, home_score, away_score,
       location
FROM hockey_games

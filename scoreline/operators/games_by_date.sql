SELECT sport, game_date, home_team, away_team, home_score, away_score, location
FROM game_results WHERE game_date = DATE '2025-02-09'
ORDER BY home_team, away_team, inserted_at

SELECT sport, game_date, home_team, away_team, home_score, away_score, inserted_at, game_id
FROM game_results WHERE game_id IS NOT NULL
ORDER BY game_date DESC, inserted_at DESC, sport, home_team, away_team
LIMIT 5

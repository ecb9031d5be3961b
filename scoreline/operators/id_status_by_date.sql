WITH rows AS (
    SELECT game_date, sport, home_team, away_team, game_id, inserted_at,
           CASE WHEN game_id IS NOT NULL THEN 'HAS ID' ELSE 'MISSING' END AS status
    FROM game_results WHERE game_date BETWEEN DATE '2025-02-03' AND DATE '2025-02-09'
)
SELECT game_date, sport, home_team, away_team, game_id, status, count(*) OVER (PARTITION BY status) AS label_count
FROM rows ORDER BY game_date, home_team, away_team, inserted_at

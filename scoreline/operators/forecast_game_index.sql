WITH @forecast_index,
per_key AS (
    SELECT sport, game_date, team_away, team_home, count(DISTINCT game_id) AS candidates
    FROM index_rows GROUP BY ALL
)
SELECT i.sport, i.game_id, i.game_date, i.team_away, i.team_home, k.candidates
FROM index_rows i JOIN per_key k USING (sport, game_date, team_away, team_home)

WITH @forecast_index, @game_records,
ranked AS (
    SELECT g.*,
           CASE WHEN reason IS NULL THEN row_number() OVER (
               PARTITION BY reason IS NULL, sport, game_date, c_home, c_away
               ORDER BY batch_id, position) END AS rn,
           EXISTS (SELECT 1 FROM stored_keys s
                   WHERE s.sport = g.sport AND s.game_date = g.game_date
                     AND s.c_home = g.c_home AND s.c_away = g.c_away) AS stored
    FROM game_records g
)
SELECT r.batch_id, r.position,
       CASE WHEN r.reason IS NOT NULL THEN 'error'
            WHEN r.stored OR r.rn > 1 THEN 'skipped' ELSE 'inserted' END AS disposition,
       r.reason,
       CASE WHEN r.reason IS NULL THEN k.matched_id END AS game_id
FROM ranked r
LEFT JOIN id_by_key k
  ON r.sport = k.sport AND r.game_date = k.game_date AND r.c_away = k.team_away AND r.c_home = k.team_home
ORDER BY r.batch_id, r.position

WITH @alias_map, @game_records,
ranked AS (
    SELECT g.*,
           CASE WHEN reason IS NULL THEN row_number() OVER (
               PARTITION BY reason IS NULL, sport, game_date, c_home, c_away
               ORDER BY uploaded_at, batch_id, position) END AS rn,
           EXISTS (SELECT 1 FROM stored_keys s
                   WHERE s.sport = g.sport AND s.game_date = g.game_date
                     AND s.c_home = g.c_home AND s.c_away = g.c_away) AS stored
    FROM game_records g
),
disp AS (
    SELECT batch_id,
           CASE WHEN reason IS NOT NULL THEN 'error'
                WHEN stored OR rn > 1 THEN 'skipped' ELSE 'inserted' END AS disposition
    FROM ranked
)
SELECT f.batch_id,
       count(d.batch_id) AS records,
       count(*) FILTER (WHERE d.disposition = 'inserted') AS inserted,
       count(*) FILTER (WHERE d.disposition = 'skipped') AS skipped,
       count(*) FILTER (WHERE d.disposition = 'error') AS errors,
       CASE WHEN NOT f.readable THEN 'failed' WHEN count(d.batch_id) = 0 THEN 'empty' ELSE 'loaded' END AS status
FROM file_items f LEFT JOIN disp d ON d.batch_id = f.batch_id
GROUP BY f.batch_id, f.readable
ORDER BY f.batch_id

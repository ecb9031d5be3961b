WITH games AS (
    SELECT game_id, max(game_date) AS game_date
    FROM game_results WHERE game_id IS NOT NULL
    GROUP BY game_id
    ORDER BY game_date DESC, game_id DESC
    LIMIT 10
),
counts AS (
    SELECT g.game_id, g.game_date, count(f.game_id) AS forecast_rows,
           count(f.actual_team_away_points) AS settled_rows
    FROM games g LEFT JOIN forecasts f ON f.game_id = g.game_id
    GROUP BY g.game_id, g.game_date
),
labelled AS (
    SELECT *, CASE WHEN forecast_rows = 0 THEN 'no forecasts'
                   WHEN settled_rows = forecast_rows THEN 'synced' ELSE 'missing' END AS status
    FROM counts
)
SELECT game_id, game_date, forecast_rows, settled_rows, status,
       NOT bool_or(status = 'missing') OVER () AS passed
FROM labelled
ORDER BY game_date DESC, game_id DESC

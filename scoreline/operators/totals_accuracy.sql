WITH @settled_forecasts,
rows AS (SELECT * FROM settled WHERE actual_points_total_over IS NOT NULL),
per AS (
    SELECT 'model' AS forecaster, count(*) AS rows,
           count(*) FILTER (WHERE model_points_total_over_bet = actual_points_total_over) AS hits FROM rows
    UNION ALL
    SELECT 'market', count(*),
           count(*) FILTER (WHERE market_points_total_over_bet = actual_points_total_over) FROM rows
)
SELECT forecaster, rows, hits, CASE WHEN rows = 0 THEN NULL ELSE hits / rows END AS share FROM per

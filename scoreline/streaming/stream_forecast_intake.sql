WITH @settled_forecasts
SELECT DISTINCT ON (forecast_id) * EXCLUDE (r_date, has_result) FROM settled

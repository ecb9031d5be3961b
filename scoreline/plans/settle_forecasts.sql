WITH @settled_forecasts
SELECT * EXCLUDE (r_date, has_result) FROM settled

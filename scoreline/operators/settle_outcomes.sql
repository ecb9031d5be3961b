WITH @settled_forecasts
SELECT forecast_id, game_id, points_total_over, actual_team_home_win, actual_points_total_over FROM settled

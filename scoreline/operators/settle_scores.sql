WITH @settled_forecasts
SELECT forecast_id, game_id, actual_team_away_points, actual_team_home_points, actual_points_total FROM settled

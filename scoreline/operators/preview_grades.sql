WITH @settled_forecasts
SELECT forecast_id, game_id, market_ticker,
       CASE WHEN model_points_total_over_bet IS NOT NULL THEN 'over/under'
            WHEN model_team_home_winner_bet = 1 THEN 'team winner' ELSE 'none' END AS bet_type,
       model_bet_correct AS stored_model, c_model AS new_model,
       market_bet_correct AS stored_market, c_market AS new_market
FROM graded
WHERE actual_team_away_points IS NOT NULL AND has_result
ORDER BY game_id, market_ticker, forecast_id
LIMIT 15

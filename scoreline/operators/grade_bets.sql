WITH @settled_forecasts
SELECT forecast_id, game_id, model_bet_correct, market_bet_correct FROM settled

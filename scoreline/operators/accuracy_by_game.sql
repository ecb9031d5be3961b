WITH @settled_forecasts,
agg AS (
    SELECT game_id, count(*) AS markets,
           count(*) FILTER (WHERE model_bet_correct = 1) AS model_correct,
           count(*) FILTER (WHERE market_bet_correct = 1) AS market_correct
    FROM settled WHERE actual_team_away_points IS NOT NULL AND game_id IS NOT NULL
    GROUP BY game_id
)
SELECT game_id, markets, model_correct, market_correct, CASE WHEN (markets) = 0 THEN NULL ELSE ((20000 * (model_correct) + (markets)) // (2 * (markets))) / 100.0 END AS model_accuracy
FROM agg ORDER BY model_accuracy DESC, game_id

WITH @settled_forecasts,
agg AS (
    SELECT r_date AS game_date, count(*) AS bets,
           count(*) FILTER (WHERE model_bet_correct = 1) AS model_correct,
           count(*) FILTER (WHERE market_bet_correct = 1) AS market_correct
    FROM settled WHERE actual_team_away_points IS NOT NULL AND has_result
    GROUP BY r_date
)
SELECT game_date, bets, model_correct, market_correct,
       CASE WHEN (bets) = 0 THEN NULL ELSE ((20000 * (model_correct) + (bets)) // (2 * (bets))) / 100.0 END AS model_pct, CASE WHEN (bets) = 0 THEN NULL ELSE ((20000 * (market_correct) + (bets)) // (2 * (bets))) / 100.0 END AS market_pct
FROM agg ORDER BY game_date

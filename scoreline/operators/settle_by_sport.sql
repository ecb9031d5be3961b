WITH @settled_forecasts,
agg AS (
    SELECT sport, count(*) FILTER (WHERE actual_team_away_points IS NOT NULL) AS bets,
           count(*) FILTER (WHERE actual_team_away_points IS NOT NULL AND model_bet_correct = 1) AS model_correct,
           count(*) FILTER (WHERE actual_team_away_points IS NOT NULL AND market_bet_correct = 1) AS market_correct
    FROM settled GROUP BY sport
)
SELECT sport, bets, model_correct, market_correct,
       CASE WHEN (bets) = 0 THEN NULL ELSE ((20000 * (model_correct) + (bets)) // (2 * (bets))) / 100.0 END AS model_pct,
       CASE WHEN (bets) = 0 THEN NULL ELSE ((20000 * (market_correct) + (bets)) // (2 * (bets))) / 100.0 END AS market_pct
FROM agg

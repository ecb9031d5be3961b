SELECT count(*) AS settled_rows,
       count(*) FILTER (WHERE model_bet_correct IS NULL) AS model_missing,
       count(*) FILTER (WHERE market_bet_correct IS NULL) AS market_missing
FROM forecasts
WHERE actual_team_away_points IS NOT NULL

WITH @settled_forecasts
SELECT count(*) AS rows,
       count(*) FILTER (WHERE model_team_home_winner_bet = actual_team_home_win) AS model_correct,
       count(*) FILTER (WHERE market_team_home_winner_bet = actual_team_home_win) AS market_correct
FROM settled WHERE actual_team_home_win IS NOT NULL

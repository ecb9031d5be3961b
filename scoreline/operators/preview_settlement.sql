WITH @result_by_game
SELECT f.forecast_id, f.game_id, f.market_ticker,
       f.actual_team_away_points AS stored_away, f.actual_team_home_points AS stored_home,
       r.away_score AS proposed_away, r.home_score AS proposed_home, r.away_score + r.home_score AS proposed_total,
       CASE WHEN r.home_score > r.away_score THEN 1 ELSE 0 END AS proposed_home_win,
       CASE WHEN f.points_total_over IS NULL THEN NULL
            WHEN r.home_score + r.away_score > f.points_total_over THEN 1 ELSE 0 END AS proposed_over
FROM forecasts f JOIN result_by_game r ON f.game_id = r.game_id
WHERE f.actual_team_away_points IS NULL
ORDER BY f.game_id, f.market_ticker, f.forecast_id
LIMIT 10

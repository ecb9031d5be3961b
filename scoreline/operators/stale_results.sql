WITH @settled_forecasts,
loads AS (SELECT game_id, max(inserted_at) AS last_load FROM game_results GROUP BY game_id),
settlements AS (SELECT game_id, max(settled_at) AS last_settled FROM settlement_log GROUP BY game_id)
SELECT game_id, last_load, last_settled, count(*) AS settled_rows,
       count(*) FILTER (WHERE actual_team_away_points IS DISTINCT FROM r_away
                           OR actual_team_home_points IS DISTINCT FROM r_home) AS wrong_scores,
       count(*) FILTER (WHERE (model_bet_correct IS NOT NULL AND model_bet_correct IS DISTINCT FROM c_model)
                           OR (market_bet_correct IS NOT NULL AND market_bet_correct IS DISTINCT FROM c_market)) AS wrong_grades
FROM graded JOIN loads USING (game_id) JOIN settlements USING (game_id)
WHERE last_load > last_settled AND actual_team_away_points IS NOT NULL
GROUP BY game_id, last_load, last_settled

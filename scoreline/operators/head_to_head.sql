WITH @settled_forecasts,
labelled AS (
    SELECT CASE WHEN model_bet_correct = 1 AND market_bet_correct = 0 THEN 'model better'
                WHEN model_bet_correct = 0 AND market_bet_correct = 1 THEN 'market better'
                WHEN model_bet_correct = 1 AND market_bet_correct = 1 THEN 'both correct'
                ELSE 'both wrong' END AS outcome,
           model_bet_correct IS NULL OR market_bet_correct IS NULL AS ungraded
    FROM settled WHERE actual_team_away_points IS NOT NULL
)
SELECT outcome, count(*) AS rows, count(*) FILTER (WHERE ungraded) AS ungraded
FROM labelled GROUP BY outcome ORDER BY outcome

-- One result per game id: the row loaded last, ties to the greater home then away score.
result_by_game AS (
    SELECT game_id, home_score, away_score, game_date
    FROM (
        SELECT game_id, home_score, away_score, game_date,
               row_number() OVER (PARTITION BY game_id
                                  ORDER BY inserted_at DESC, home_score DESC, away_score DESC, game_date DESC) AS rn
        FROM game_results
        WHERE game_id IS NOT NULL
    )
    WHERE rn = 1
)

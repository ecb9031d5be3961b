WITH per_day AS (
    SELECT sport, game_date, count(*) AS games, max(inserted_at) AS last_inserted
    FROM game_results GROUP BY sport, game_date
)
SELECT sport, game_date, games, last_inserted FROM (
    SELECT *, row_number() OVER (PARTITION BY sport ORDER BY game_date DESC) AS rn FROM per_day
) WHERE rn <= 30
ORDER BY sport, game_date DESC

SELECT count(*) AS games, count(game_id) AS with_id, count(*) - count(game_id) AS without_id,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE ((20000 * (count(game_id)) + (count(*))) // (2 * (count(*)))) / 100.0 END AS pct_with_id,
       count(DISTINCT game_id) AS distinct_ids
FROM game_results

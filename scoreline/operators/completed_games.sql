WITH @scoreboard_games, @hockey_games,
all_games AS (
    SELECT * FROM scoreboard_games
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
    UNION ALL
    SELECT * FROM hockey_games
),
done AS (
    SELECT * FROM all_games
    WHERE http_status = 200 AND feed_date < DATE '2025-07-01'
      AND ((sport IN ('nba', 'nfl') AND state = 'post') OR (sport = 'nhl' AND upper(state) IN ('OFF', 'FINAL')))
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sport, feed_date, home_team, away_team
                                 ORDER BY fetched_at DESC, payload_id DESC, event_index DESC) AS rn
    FROM done
)
SELECT sport, feed_date AS game_date, home_team, away_team, home_score, away_score,
       home_score + away_score AS points_total, location, payload_id
FROM ranked WHERE rn = 1

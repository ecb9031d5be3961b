WITH @alias_map,
named AS (
    SELECT r.*, coalesce(h.canonical, r.home_team) AS c_home, coalesce(a.canonical, r.away_team) AS c_away
    FROM game_results r
    LEFT JOIN alias_map h ON r.home_team = h.alias
    LEFT JOIN alias_map a ON r.away_team = a.alias
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY sport, game_date, c_home, c_away
                              ORDER BY inserted_at DESC, (game_id IS NOT NULL) DESC, home_score DESC, away_score DESC,
                                       points_total DESC, location DESC, game_id DESC) AS rn,
           count(*) OVER (PARTITION BY sport, game_date, c_home, c_away) - 1 AS duplicates
    FROM named
)
SELECT sport, game_date, c_home AS home_team, c_away AS away_team, home_score, away_score, points_total,
       location, inserted_at, game_id, duplicates
FROM ranked WHERE rn = 1

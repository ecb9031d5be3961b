WITH @alias_map,
ranked AS (
    SELECT r.sport, r.game_date, coalesce(h.canonical, r.home_team) AS home, coalesce(a.canonical, r.away_team) AS away, home_score, away_score,
           row_number() OVER (PARTITION BY r.sport, game_date, coalesce(h.canonical, r.home_team), coalesce(a.canonical, r.away_team)
                              ORDER BY inserted_at DESC, (game_id IS NOT NULL) DESC, home_score DESC, away_score DESC) AS rn
    FROM game_results r
    LEFT JOIN alias_map h ON r.home_team = h.alias
    LEFT JOIN alias_map a ON r.away_team = a.alias
),
sides AS (
    SELECT sport, game_date, home AS team, home_score AS own, away_score AS other, 1 AS at_home FROM ranked WHERE rn = 1
    UNION ALL
    SELECT sport, game_date, away, away_score, home_score, 0 FROM ranked WHERE rn = 1
),
records AS (
    SELECT sport, year(game_date - INTERVAL 6 MONTH)::BIGINT AS season, team, count(*) AS games,
           count(*) FILTER (own > other) AS wins, count(*) FILTER (own < other) AS losses, count(*) FILTER (own = other) AS ties,
           count(*) FILTER (own > other AND at_home = 1) AS home_wins, count(*) FILTER (own > other AND at_home = 0) AS away_wins,
           sum(own)::BIGINT AS points_for, sum(other)::BIGINT AS points_against
    FROM sides GROUP BY ALL
)
SELECT *, (wins + ties / 2) / games AS win_share,
       1 + (SELECT count(*) FROM records b
            WHERE b.sport = a.sport AND b.season = a.season
              AND ((2 * b.wins + b.ties) * a.games > (2 * a.wins + a.ties) * b.games
                   OR ((2 * b.wins + b.ties) * a.games = (2 * a.wins + a.ties) * b.games
                       AND b.points_for - b.points_against > a.points_for - a.points_against))) AS place
FROM records a

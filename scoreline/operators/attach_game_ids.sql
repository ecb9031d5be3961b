WITH @forecast_index,
named AS (
    SELECT r.*, coalesce(h.canonical, r.home_team) AS c_home, coalesce(a.canonical, r.away_team) AS c_away
    FROM game_results r
    LEFT JOIN alias_map h ON r.home_team = h.alias
    LEFT JOIN alias_map a ON r.away_team = a.alias
),
matched AS (
    SELECT n.sport, n.game_date, n.home_team, n.away_team, n.home_score, n.away_score, n.points_total,
           n.location, n.inserted_at, k.matched_id AS game_id, coalesce(k.candidates, 0) AS candidates
    FROM named n LEFT JOIN id_by_key k
      ON n.sport = k.sport AND n.game_date = k.game_date AND n.c_away = k.team_away AND n.c_home = k.team_home
)
SELECT *, count(game_id) OVER () AS matched_total, count(*) OVER () - count(game_id) OVER () AS unmatched_total
FROM matched

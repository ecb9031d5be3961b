WITH @forecast_index,
named AS (
    SELECT r.*, coalesce(h.canonical, r.home_team) AS c_home, coalesce(a.canonical, r.away_team) AS c_away
    FROM game_results r
    LEFT JOIN alias_map h ON r.home_team = h.alias
    LEFT JOIN alias_map a ON r.away_team = a.alias
    WHERE r.game_date >= DATE '2025-01-01'
),
labelled AS (
    SELECT n.sport, n.game_date, n.home_team, n.away_team, n.inserted_at, n.game_id, k.matched_id AS proposed_id,
           CASE WHEN k.matched_id IS NOT NULL THEN 'MATCHED' ELSE 'NO MATCH' END AS status
    FROM named n LEFT JOIN id_by_key k
      ON n.sport = k.sport AND n.game_date = k.game_date AND n.c_away = k.team_away AND n.c_home = k.team_home
)
SELECT *, count(*) OVER (PARTITION BY status) AS status_count
FROM labelled
ORDER BY game_date, home_team, away_team, inserted_at

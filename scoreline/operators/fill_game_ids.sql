WITH @forecast_index,
named AS (
    SELECT r.*, coalesce(h.canonical, r.home_team) AS c_home, coalesce(a.canonical, r.away_team) AS c_away
    FROM game_results r
    LEFT JOIN alias_map h ON r.home_team = h.alias
    LEFT JOIN alias_map a ON r.away_team = a.alias
),
day_keys AS (SELECT * FROM id_by_key WHERE game_date = DATE '2025-02-09')
SELECT n.sport, n.game_date, n.home_team, n.away_team, n.home_score, n.away_score, n.points_total,
       n.location, n.inserted_at,
       CASE WHEN n.game_date = DATE '2025-02-09' AND n.game_id IS NULL THEN k.matched_id ELSE n.game_id END AS game_id
FROM named n LEFT JOIN day_keys k
  ON n.sport = k.sport AND n.game_date = k.game_date AND n.c_away = k.team_away AND n.c_home = k.team_home

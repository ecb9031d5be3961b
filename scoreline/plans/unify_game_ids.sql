WITH ids AS (
    WITH RECURSIVE @forecast_index,
    pairs AS (SELECT DISTINCT game_id, sport, game_date, team_away, team_home FROM index_rows),
    beside AS (
        SELECT DISTINCT a.game_id, b.game_id AS other
        FROM pairs a JOIN pairs b ON a.sport = b.sport AND a.game_date = b.game_date AND a.team_away = b.team_away AND a.team_home = b.team_home
    ),
    reach AS (
        SELECT game_id, other FROM beside
        UNION
        SELECT r.game_id, b.other FROM reach r JOIN beside b ON b.game_id = r.other
    ),
    least AS (SELECT game_id, min(other) AS new_id FROM reach GROUP BY game_id)
    SELECT p.*, l.new_id FROM pairs p JOIN least l USING (game_id)
),
by_id AS (SELECT DISTINCT game_id, new_id FROM ids),
by_key AS (SELECT DISTINCT sport, game_date, team_away, team_home, new_id FROM ids),
new_forecasts AS (
    WITH @alias_map,
    keyed AS (
        SELECT f.*, coalesce(aa.canonical, f.team_away) AS c_away, coalesce(ah.canonical, f.team_home) AS c_home,
               regexp_extract(event_ticker, '-(\d{2}[A-Z]{3}\d{2})', 1) AS raw
        FROM forecasts f LEFT JOIN alias_map aa ON f.team_away = aa.alias LEFT JOIN alias_map ah ON f.team_home = ah.alias
    )
    SELECT f.* EXCLUDE (c_away, c_home, raw) REPLACE (coalesce(i.new_id, f.game_id, k.new_id) AS game_id)
    FROM keyed f
    LEFT JOIN by_id i ON f.game_id = i.game_id
    LEFT JOIN by_key k ON f.sport = k.sport AND f.c_away = k.team_away AND f.c_home = k.team_home
         AND k.game_date = try_strptime(CASE WHEN substr(raw, 1, 2) >= '69' THEN '19' ELSE '20' END || substr(raw, 1, 2) || '-' || substr(raw, 3, 3) || '-' || substr(raw, 6, 2), '%Y-%b-%d')::DATE
),
new_results AS (
    WITH @alias_map
    SELECT r.* REPLACE (coalesce(i.new_id, own.game_id, k.new_id, r.game_id) AS game_id)
    FROM game_results r
    LEFT JOIN alias_map aa ON r.away_team = aa.alias LEFT JOIN alias_map ah ON r.home_team = ah.alias
    LEFT JOIN by_id i ON r.game_id = i.game_id
    LEFT JOIN (SELECT DISTINCT game_id FROM forecasts) own ON r.game_id = own.game_id
    LEFT JOIN by_key k ON r.sport = k.sport AND r.game_date = k.game_date
         AND coalesce(aa.canonical, r.away_team) = k.team_away AND coalesce(ah.canonical, r.home_team) = k.team_home
)
SELECT * FROM (
    WITH forecasts AS (SELECT * FROM new_forecasts), game_results AS (SELECT * FROM new_results), @settled_forecasts
    SELECT * EXCLUDE (r_date, has_result) FROM settled
)

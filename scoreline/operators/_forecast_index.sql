-- Distinct forecast games by sport, id, ticker date and canonical names.
@alias_map,
ticker AS (
    SELECT sport, game_id, team_away, team_home,
           regexp_extract(event_ticker, '-(\d{2}[A-Z]{3}\d{2})', 1) AS raw
    FROM forecasts
),
dated AS (
    SELECT sport, game_id, team_away, team_home,
           CASE WHEN raw = '' THEN NULL
                ELSE try_strptime(CASE WHEN CAST(substr(raw, 1, 2) AS INTEGER) >= 69 THEN '19' ELSE '20' END
                                  || substr(raw, 1, 2) || '-' || substr(raw, 3, 3) || '-' || substr(raw, 6, 2),
                                  '%Y-%b-%d')::DATE END AS game_date
    FROM ticker
),
index_rows AS (
    SELECT DISTINCT d.sport, d.game_id, d.game_date,
           coalesce(aa.canonical, d.team_away) AS team_away,
           coalesce(ah.canonical, d.team_home) AS team_home
    FROM dated d
    LEFT JOIN alias_map aa ON d.team_away = aa.alias
    LEFT JOIN alias_map ah ON d.team_home = ah.alias
    WHERE d.game_id IS NOT NULL AND d.game_date IS NOT NULL
),
id_by_key AS (
    SELECT sport, game_date, team_away, team_home, min(game_id) AS matched_id,
           count(DISTINCT game_id) AS candidates
    FROM index_rows GROUP BY ALL
)

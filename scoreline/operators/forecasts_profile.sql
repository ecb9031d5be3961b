WITH ticker AS (
    SELECT game_id, team_away, team_home, regexp_extract(event_ticker, '-(\d{2}[A-Z]{3}\d{2})', 1) AS raw
    FROM forecasts
),
games AS (
    SELECT DISTINCT game_id, team_away, team_home,
           CASE WHEN raw = '' THEN NULL
                ELSE try_strptime(CASE WHEN CAST(substr(raw, 1, 2) AS INTEGER) >= 69 THEN '19' ELSE '20' END
                                  || substr(raw, 1, 2) || '-' || substr(raw, 3, 3) || '-' || substr(raw, 6, 2),
                                  '%Y-%b-%d')::DATE END AS game_date
    FROM ticker
)
SELECT count(*) AS games, min(game_date) AS first_date, max(game_date) AS last_date FROM games

WITH ticker AS (
    SELECT sport, team_home AS home, team_away AS away, regexp_extract(event_ticker, '-(\d{2}[A-Z]{3}\d{2})', 1) AS raw FROM forecasts
),
seen AS (
    SELECT sport, game_date, home_team AS home, away_team AS away FROM game_results
    UNION
    SELECT sport, try_strptime(CASE WHEN substr(raw, 1, 2) >= '69' THEN '19' ELSE '20' END || substr(raw, 1, 2) || '-' || substr(raw, 3, 3) || '-' || substr(raw, 6, 2), '%Y-%b-%d')::DATE, home, away
    FROM ticker WHERE raw <> ''
),
evidence AS (
    SELECT a.sport, a.game_date,
           CASE WHEN a.home = b.home THEN a.away ELSE a.home END AS alias, CASE WHEN a.home = b.home THEN b.away ELSE b.home END AS official
    FROM seen a JOIN seen b ON a.sport = b.sport AND a.game_date = b.game_date AND (a.home = b.home) <> (a.away = b.away)
),
days AS (
    SELECT sport, alias, official, count(DISTINCT game_date) AS days
    FROM evidence e
    WHERE EXISTS (SELECT 1 FROM team_roster r WHERE r.sport = e.sport AND r.team = e.official)
      AND NOT EXISTS (SELECT 1 FROM team_roster r WHERE r.sport = e.sport AND r.team = e.alias)
    GROUP BY ALL
)
SELECT sport, alias, official, days, count(*) OVER (PARTITION BY sport, alias) AS officials,
       EXISTS (SELECT 1 FROM team_aliases t WHERE t.sport = d.sport AND t.alias = d.alias AND t.canonical = d.official) AS listed
FROM days d

WITH @alias_map,
names AS (
    SELECT DISTINCT sport, name FROM (
        SELECT sport, home_team AS name FROM game_results UNION ALL SELECT sport, away_team FROM game_results
    ) WHERE name IS NOT NULL
),
resolved AS (
    SELECT n.sport, n.name, coalesce(c.team, a.canonical, n.name) AS official
    FROM names n
    LEFT JOIN team_roster c ON c.sport = n.sport AND c.code = n.name
    LEFT JOIN alias_map a ON n.name = a.alias
)
SELECT r.sport, r.name, r.official,
       EXISTS (SELECT 1 FROM team_roster t WHERE t.sport = r.sport AND t.team = r.official) AS on_roster
FROM resolved r

WITH @alias_map,
names AS (
    SELECT 'forecasts' AS source, team_away AS name FROM forecasts
    UNION SELECT 'forecasts', team_home FROM forecasts
    UNION SELECT 'results', home_team FROM game_results
    UNION SELECT 'results', away_team FROM game_results
)
SELECT n.source, n.name, coalesce(a.canonical, n.name) AS canonical
FROM names n LEFT JOIN alias_map a ON n.name = a.alias
WHERE n.name IS NOT NULL

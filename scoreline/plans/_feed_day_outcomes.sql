-- Outcome of loading each planned sport-day from its latest successful fetch ("planned" comes first).
latest_fetch AS (
    SELECT sport, feed_date, payload_id,
           coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false) AS readable
    FROM (
        SELECT p.*, row_number() OVER (PARTITION BY p.sport, p.feed_date ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM feed_payloads p JOIN planned USING (sport, feed_date)
        WHERE p.http_status = 200
    ) WHERE rn = 1
),
fetched_games AS (
    SELECT g.* FROM (
        SELECT payload_id, event_index, sport, feed_date, state, home_team, away_team, home_score, away_score, location
        FROM scoreboard_games
        WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
        UNION ALL
        SELECT payload_id, event_index, sport, feed_date, state, home_team, away_team, home_score, away_score, location
        FROM hockey_games
    ) g JOIN latest_fetch l USING (payload_id)
    WHERE (g.sport IN ('nba', 'nfl') AND g.state = 'post') OR (g.sport = 'nhl' AND upper(g.state) IN ('OFF', 'FINAL'))
),
official_games AS (
    SELECT g.sport, g.feed_date, g.event_index,
           coalesce(rh.team, ah.canonical, g.home_team) AS home_team,
           coalesce(ra.team, aa.canonical, g.away_team) AS away_team
    FROM fetched_games g
    LEFT JOIN team_roster rh ON rh.sport = g.sport AND rh.code = g.home_team
    LEFT JOIN team_roster ra ON ra.sport = g.sport AND ra.code = g.away_team
    LEFT JOIN alias_map ah ON ah.alias = g.home_team
    LEFT JOIN alias_map aa ON aa.alias = g.away_team
),
day_games AS (
    SELECT DISTINCT g.sport, g.feed_date, coalesce(h.canonical, g.home_team) AS c_home,
           coalesce(a.canonical, g.away_team) AS c_away
    FROM official_games g
    LEFT JOIN alias_map h ON h.alias = g.home_team
    LEFT JOIN alias_map a ON a.alias = g.away_team
),
stored_keys AS (
    SELECT DISTINCT r.sport, r.game_date, coalesce(h.canonical, r.home_team) AS c_home,
           coalesce(a.canonical, r.away_team) AS c_away
    FROM game_results r
    LEFT JOIN alias_map h ON r.home_team = h.alias
    LEFT JOIN alias_map a ON r.away_team = a.alias
),
day_counts AS (
    SELECT d.sport, d.feed_date,
           count(*) FILTER (WHERE s.sport IS NULL) AS inserted,
           count(*) FILTER (WHERE s.sport IS NOT NULL) AS skipped,
           count(*) AS games
    FROM day_games d
    LEFT JOIN stored_keys s ON s.sport = d.sport AND s.game_date = d.feed_date AND s.c_home = d.c_home AND s.c_away = d.c_away
    GROUP BY d.sport, d.feed_date
),
outcomes AS (
    SELECT p.sport, p.feed_date,
           CASE WHEN l.payload_id IS NULL OR NOT l.readable THEN 'failed'
                WHEN coalesce(c.games, 0) = 0 THEN 'empty' ELSE 'loaded' END AS status,
           coalesce(c.inserted, 0) AS inserted, coalesce(c.skipped, 0) AS skipped, 0::BIGINT AS errors
    FROM planned p
    LEFT JOIN latest_fetch l USING (sport, feed_date)
    LEFT JOIN day_counts c USING (sport, feed_date)
)

-- One row per hockey game with both sides, codes and integer scores present; codes resolved by the roster.
hockey_events AS (
    SELECT p.payload_id, p.sport, p.feed_date, p.fetched_at, p.http_status, i.idx AS event_index,
           json_extract(p.payload, '$.games[' || i.idx || ']') AS g
    FROM feed_payloads p,
         LATERAL (SELECT unnest(range(coalesce(json_array_length(p.payload, '$.games'), 0)::BIGINT)) AS idx) i
    WHERE p.sport = 'nhl' AND json_valid(p.payload) AND json_type(p.payload, '$.games') = 'ARRAY'
),
hockey_parsed AS (
    SELECT payload_id, event_index, sport, feed_date, fetched_at, http_status,
           g ->> '$.gameState' AS state,
           g ->> '$.homeTeam.abbrev' AS home_code, g ->> '$.awayTeam.abbrev' AS away_code,
           CASE WHEN json_type(g, '$.homeTeam.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(g ->> '$.homeTeam.score' AS BIGINT) END AS home_score,
           CASE WHEN json_type(g, '$.awayTeam.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(g ->> '$.awayTeam.score' AS BIGINT) END AS away_score,
           g ->> '$.venue.default' AS venue
    FROM hockey_events
),
hockey_games AS (
    SELECT h.payload_id, h.event_index, h.sport, h.feed_date, h.fetched_at, h.http_status, h.state,
           coalesce(rh.team, h.home_code) AS home_team, coalesce(ra.team, h.away_code) AS away_team,
           h.home_score, h.away_score, coalesce(h.venue, rh.venue, 'Unknown Venue') AS location
    FROM hockey_parsed h
    LEFT JOIN (SELECT * FROM team_roster WHERE sport = 'nhl') rh ON rh.code = h.home_code
    LEFT JOIN (SELECT * FROM team_roster WHERE sport = 'nhl') ra ON ra.code = h.away_code
    WHERE h.home_code IS NOT NULL AND h.away_code IS NOT NULL
      AND h.home_score IS NOT NULL AND h.away_score IS NOT NULL
)

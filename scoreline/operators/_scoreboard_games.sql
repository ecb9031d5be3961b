-- One row per scoreboard event (basketball and football layout) with both sides present.
scoreboard_events AS (
    SELECT p.payload_id, p.sport, p.feed_date, p.fetched_at, p.http_status, i.idx AS event_index,
           json_extract(p.payload, '$.events[' || i.idx || ']') AS ev
    FROM feed_payloads p,
         LATERAL (SELECT unnest(range(coalesce(json_array_length(p.payload, '$.events'), 0)::BIGINT)) AS idx) i
    WHERE p.sport IN ('nba', 'nfl') AND json_valid(p.payload) AND json_type(p.payload, '$.events') = 'ARRAY'
),
scoreboard_sides AS (
    SELECT *,
           json_extract(ev, '$.competitions[0]') AS comp,
           list_filter(json_extract(ev, '$.competitions[0].competitors[*]'), lambda c: c ->> 'homeAway' = 'home')[1] AS home,
           list_filter(json_extract(ev, '$.competitions[0].competitors[*]'), lambda c: c ->> 'homeAway' = 'away')[1] AS away
    FROM scoreboard_events
),
scoreboard_games AS (
    SELECT payload_id, event_index, sport, feed_date, fetched_at, http_status,
           ev ->> '$.status.type.state' AS state,
           home ->> '$.team.displayName' AS home_team,
           away ->> '$.team.displayName' AS away_team,
           CASE WHEN regexp_full_match(home ->> '$.score', '[+-]?[0-9]+') THEN TRY_CAST(home ->> '$.score' AS BIGINT) END AS home_score,
           CASE WHEN regexp_full_match(away ->> '$.score', '[+-]?[0-9]+') THEN TRY_CAST(away ->> '$.score' AS BIGINT) END AS away_score,
           coalesce(comp ->> '$.venue.fullName', 'Unknown Venue') AS location
    FROM scoreboard_sides
)

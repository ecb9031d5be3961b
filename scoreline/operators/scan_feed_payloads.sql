SELECT payload_id, sport, feed_date, fetched_at, http_status, payload
FROM feed_payloads
WHERE sport IN ('nba', 'nhl', 'nfl') AND feed_date BETWEEN DATE '2022-09-01' AND DATE '2025-06-30'

WITH bounds AS (SELECT min(feed_date) AS s, max(feed_date) AS e FROM feed_payloads),
days AS (
    SELECT sp.sport, d::DATE AS day
    FROM bounds, (VALUES ('nba'), ('nhl'), ('nfl')) sp(sport), generate_series(bounds.s, bounds.e, INTERVAL 1 DAY) g(d)
),
md AS (SELECT sport, day, month(day) * 100 + day(day) AS md, dayofweek(day) AS dow FROM days)
SELECT sport, day,
       CASE sport
           WHEN 'nba' THEN (md >= 1015 OR md <= 415) AND NOT (md BETWEEN 212 AND 218)
           WHEN 'nhl' THEN (md >= 1007 OR md <= 420) AND NOT (md BETWEEN 206 AND 224)
           WHEN 'nfl' THEN (md >= 904 OR md <= 104) AND dow IN (4, 0, 1)
       END AS in_season
FROM md

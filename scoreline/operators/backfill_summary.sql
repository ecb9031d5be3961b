WITH planned AS (
    SELECT s.sport, d::DATE AS feed_date
    FROM (VALUES ('nba'), ('nhl'), ('nfl')) s(sport),
         generate_series(DATE '2024-10-01', DATE '2025-04-30', INTERVAL 1 DAY) g(d)
),
attempts AS (
    SELECT o.*, row_number() OVER (PARTITION BY o.sport, o.feed_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM run_outcomes o JOIN planned p ON o.sport = p.sport AND o.feed_date = p.feed_date
),
per_day AS (
    SELECT p.sport, p.feed_date,
           coalesce((SELECT lower(a.status) FROM attempts a
                     WHERE a.sport = p.sport AND a.feed_date = p.feed_date AND a.rn = 1), 'failed') AS status,
           coalesce((SELECT sum(a.inserted) FROM attempts a
                     WHERE a.sport = p.sport AND a.feed_date = p.feed_date), 0) AS inserted
    FROM planned p
)
SELECT sport, count(*) AS days, count(*) FILTER (WHERE status = 'loaded') AS successful,
       count(*) FILTER (WHERE status = 'empty') AS empty, count(*) FILTER (WHERE status = 'failed') AS failed,
       sum(inserted) AS inserted
FROM per_day GROUP BY sport ORDER BY sport

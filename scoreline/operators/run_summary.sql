SELECT sport, count(*) AS runs, coalesce(sum(inserted), 0) AS inserted, coalesce(sum(skipped), 0) AS skipped,
       coalesce(sum(errors), 0) AS errors, count(*) FILTER (WHERE lower(status) = 'failed') AS failed_runs,
       count(*) FILTER (WHERE lower(status) = 'failed') = 0 AS success
FROM run_outcomes GROUP BY sport
UNION ALL
SELECT 'all', count(*), coalesce(sum(inserted), 0), coalesce(sum(skipped), 0), coalesce(sum(errors), 0),
       count(*) FILTER (WHERE lower(status) = 'failed'), count(*) FILTER (WHERE lower(status) = 'failed') = 0
FROM run_outcomes
ORDER BY sport

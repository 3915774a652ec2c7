-- The up series: 1 for each successful scrape, 0 for each failed one.
SELECT 'up' AS metric, job, instance, ts, CASE WHEN ok THEN 1.0 ELSE 0.0 END AS value
FROM (SELECT DISTINCT * FROM probes)

-- All monitoring samples condensed to one row per series and hour.
-- Reads the results scrape_request_counters, target_up and load_container_samples.
WITH samples AS (
  SELECT metric, job, instance, handler, method, status, le, '' AS id, '' AS interface, ts, value FROM scrape_request_counters
  UNION ALL SELECT metric, job, instance, '', '', '', '', '', '', ts, value FROM target_up
  UNION ALL SELECT metric, job, instance, '', '', '', '', id, interface, ts, value FROM load_container_samples WHERE NOT is_end
),
steps AS (
  SELECT *, lag(value) OVER (PARTITION BY metric, job, instance, handler, method, status, le, id, interface ORDER BY ts) AS before
  FROM samples
)
SELECT date_trunc('hour', ts) AS hour_start, metric, job, instance, handler, method, status, le, id, interface,
       count(*) AS samples, min(value) AS min_value, max(value) AS max_value, arg_max(value, ts) AS last_value,
       CASE WHEN bool_and(suffix(metric, '_total') OR suffix(metric, '_bucket'))
            THEN sum(CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value ELSE value - before END) END AS increase
FROM steps GROUP BY ALL

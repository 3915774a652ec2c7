-- Nearest-rank latency quantiles per route over the whole span.
WITH o AS (SELECT ts, job, instance, run_id,
       CASE WHEN handler IN ('/', '/health', '/docs', '/openapi.json', '/api/v1/wells',
                             '/api/v1/forecast', '/api/v1/debug/fail') THEN handler ELSE 'none' END AS handler_label,
       method, substr(CAST(status_code AS VARCHAR), 1, 1) || 'xx' AS status, duration_s
FROM (SELECT DISTINCT * FROM request_log)
WHERE handler <> '/metrics' AND status_code IS NOT NULL),
v AS (SELECT handler_label, duration_s,
             row_number() OVER (PARTITION BY handler_label ORDER BY duration_s) AS r,
             count(*) OVER (PARTITION BY handler_label) AS n
      FROM o WHERE duration_s IS NOT NULL),
q(q) AS (VALUES (0.5), (0.95), (0.99))
SELECT handler_label, q.q::DOUBLE AS q, duration_s AS value, n
FROM v, q WHERE r = greatest(ceil(q.q * n), 1)

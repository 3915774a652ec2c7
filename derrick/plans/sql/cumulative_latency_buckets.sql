-- Cumulative latency buckets per instance, route and method, with count and sum.
WITH o AS (SELECT ts, job, instance, run_id,
       CASE WHEN handler IN ('/', '/health', '/docs', '/openapi.json', '/api/v1/wells',
                             '/api/v1/forecast', '/api/v1/debug/fail') THEN handler ELSE 'none' END AS handler_label,
       method, substr(CAST(status_code AS VARCHAR), 1, 1) || 'xx' AS status, duration_s
FROM (SELECT DISTINCT * FROM request_log)
WHERE handler <> '/metrics' AND status_code IS NOT NULL),
b(le, bound) AS (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05),
  ('0.075', 0.075), ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('0.75', 0.75), ('1.0', 1.0),
  ('2.5', 2.5), ('5.0', 5.0), ('+Inf', 'inf'::DOUBLE)),
g AS (SELECT instance, handler_label, method, count(*) AS n, sum(duration_s) AS total_s
      FROM o WHERE duration_s IS NOT NULL GROUP BY ALL)
SELECT g.instance, g.handler_label, g.method, b.le,
       (SELECT count(*) FROM o WHERE o.instance = g.instance AND o.handler_label = g.handler_label
          AND o.method = g.method AND o.duration_s IS NOT NULL
          AND (b.le = '+Inf' OR o.duration_s <= b.bound)) AS bucket,
       g.n, g.total_s
FROM g, b

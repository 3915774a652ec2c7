-- 4xx and 5xx requests per second per route, as named series.
WITH p AS (SELECT DISTINCT instance, ts, ok FROM probes WHERE job = 'forecast-api'),
l AS (SELECT DISTINCT * FROM request_log WHERE job = 'forecast-api' AND status_code IS NOT NULL),
run_at AS (
  SELECT p.instance, p.ts, p.ok, l.run_id
  FROM p ASOF JOIN l ON p.instance = l.instance AND p.ts >= l.ts
),
counted AS (
  SELECT instance, run_id, ts, method, duration_s,
         CASE WHEN handler IN ('/', '/health', '/docs', '/openapi.json', '/api/v1/wells',
                               '/api/v1/forecast', '/api/v1/debug/fail') THEN handler ELSE 'none' END AS handler,
         substr(CAST(status_code AS VARCHAR), 1, 1) || 'xx' AS status
  FROM l WHERE handler <> '/metrics'
),
cum AS (
  SELECT instance, run_id, handler, method, status, ts,
    count(*) OVER w AS requests,
    count(*) FILTER (WHERE duration_s <= 0.005) OVER w AS b0,
    count(*) FILTER (WHERE duration_s <= 0.01) OVER w AS b1,
    count(*) FILTER (WHERE duration_s <= 0.025) OVER w AS b2,
    count(*) FILTER (WHERE duration_s <= 0.05) OVER w AS b3,
    count(*) FILTER (WHERE duration_s <= 0.075) OVER w AS b4,
    count(*) FILTER (WHERE duration_s <= 0.1) OVER w AS b5,
    count(*) FILTER (WHERE duration_s <= 0.25) OVER w AS b6,
    count(*) FILTER (WHERE duration_s <= 0.5) OVER w AS b7,
    count(*) FILTER (WHERE duration_s <= 0.75) OVER w AS b8,
    count(*) FILTER (WHERE duration_s <= 1.0) OVER w AS b9,
    count(*) FILTER (WHERE duration_s <= 2.5) OVER w AS b10,
    count(*) FILTER (WHERE duration_s <= 5.0) OVER w AS b11,
    count(duration_s) OVER w AS b12
  FROM counted
  WINDOW w AS (PARTITION BY instance, run_id, handler, method, status ORDER BY ts
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
series AS (SELECT DISTINCT instance, run_id, handler, method, status FROM counted),
grid AS (
  SELECT r.instance, r.ts AS pts, s.run_id, s.handler, s.method, s.status
  FROM run_at r JOIN series s ON s.instance = r.instance AND s.run_id = r.run_id
  WHERE r.ok
),
wide AS (
  SELECT g.instance, g.handler, g.method, g.status, g.pts AS ts,
         c.requests, c.b0, c.b1, c.b2, c.b3, c.b4, c.b5, c.b6, c.b7, c.b8, c.b9, c.b10, c.b11, c.b12
  FROM grid g ASOF JOIN cum c
    ON g.instance = c.instance AND g.run_id = c.run_id AND g.handler = c.handler
   AND g.method = c.method AND g.status = c.status AND g.pts >= c.ts
),
samples AS (
  SELECT 'http_requests_total' AS metric, instance, handler, method, status, '' AS le, ts,
         CAST(requests AS DOUBLE) AS value FROM wide
  UNION ALL
  SELECT 'http_request_duration_seconds_bucket', instance, handler, method, status, u.le, ts,
         CAST(u.value AS DOUBLE)
  FROM wide, LATERAL (SELECT unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5',
                                     '0.75', '1.0', '2.5', '5.0', '+Inf']) AS le,
                             unnest([b0, b1, b2, b3, b4, b5, b6, b7, b8, b9, b10, b11, b12]) AS value) u
),
ticks AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-15 00:00:00+00', TIMESTAMPTZ '2026-03-15 06:00:00+00',
                                INTERVAL 15 SECOND)) AS t
),
lagged_rates AS (
  SELECT *, lag(value) OVER w AS pv, lag(ts) OVER w AS pts
  FROM samples
  WINDOW w AS (PARTITION BY metric, instance, handler, method, status, le ORDER BY ts)
),
win_rates AS (
  SELECT s.metric, s.instance, s.handler, s.method, s.status, s.le, tk.t, count(*) AS n,
         arg_min(s.value, s.ts) AS first_v, arg_max(s.value, s.ts) AS last_v,
         epoch_us(min(s.ts)) AS t_first, epoch_us(max(s.ts)) AS t_last,
         coalesce(sum(s.pv) FILTER (WHERE s.value < s.pv AND s.pts >= tk.t - INTERVAL 300 SECOND), 0) AS drops
  FROM ticks tk JOIN lagged_rates s ON s.ts BETWEEN tk.t - INTERVAL 300 SECOND AND tk.t
  GROUP BY ALL
),
parts_rates AS (
  SELECT *, last_v - first_v + drops AS delta, (t_last - t_first) / 1e6 AS span,
         (t_last - t_first) / 1e6 / (n - 1) AS avg,
         (t_first - (epoch_us(t) - 300000000)) / 1e6 AS head0, (epoch_us(t) - t_last) / 1e6 AS tail0
  FROM win_rates WHERE n >= 2
),
capped_rates AS (
  SELECT *, CASE WHEN head0 >= 1.1 * avg THEN avg / 2 ELSE head0 END AS head1,
            CASE WHEN tail0 >= 1.1 * avg THEN avg / 2 ELSE tail0 END AS tail
  FROM parts_rates
),
rates AS (
  SELECT metric, instance, handler, method, status, le, t,
         delta * (span + CASE WHEN delta > 0 AND first_v >= 0 THEN least(head1, span * first_v / delta)
                              ELSE head1 END + tail) / span / 300 AS value
  FROM capped_rates
)
, c AS (
  SELECT CASE WHEN regexp_full_match(status, '4..') THEN '4xx' WHEN regexp_full_match(status, '5..') THEN '5xx' END AS class,
         handler, t, value
  FROM rates WHERE metric = 'http_requests_total'
)
SELECT class || ' - ' || handler AS series, class, handler, t, sum(value) AS value
FROM c WHERE class IS NOT NULL GROUP BY class, handler, t

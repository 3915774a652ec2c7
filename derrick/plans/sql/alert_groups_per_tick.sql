-- Sent alerts batched by name and tick, with status, counts and instances.
WITH up AS (SELECT DISTINCT instance, ts, CASE WHEN ok THEN 1.0 ELSE 0.0 END AS value
        FROM probes WHERE job = 'forecast-api'),
insts AS (SELECT DISTINCT instance FROM up),
ticks AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-15 00:00:00+00', TIMESTAMPTZ '2026-03-15 06:00:00+00',
                                INTERVAL 15 SECOND)) AS t
),
latest AS (
  SELECT i.instance, tk.t, u.ts, u.value FROM insts i CROSS JOIN ticks tk
  ASOF JOIN up u ON u.instance = i.instance AND tk.t >= u.ts
),
status AS (SELECT instance, t, value FROM latest WHERE ts >= t - INTERVAL 300 SECOND),
steps AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-14 23:30:00+00', TIMESTAMPTZ '2026-03-15 06:00:00+00',
                                INTERVAL 15 SECOND)) AS s
),
inner_points AS (
  SELECT i.instance, st.s, u.ts, CASE WHEN u.value = 0 THEN 1.0 ELSE 0.0 END AS down
  FROM insts i CROSS JOIN steps st
  ASOF JOIN up u ON u.instance = i.instance AND st.s >= u.ts
),
flag AS (
  SELECT p.instance, tk.t, max(p.down) AS value
  FROM ticks tk JOIN inner_points p ON p.s BETWEEN tk.t - INTERVAL 1800 SECOND AND tk.t
  WHERE p.ts >= p.s - INTERVAL 300 SECOND
  GROUP BY p.instance, tk.t
),
p AS (SELECT DISTINCT instance, ts, ok FROM probes WHERE job = 'forecast-api'),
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
),
cond_APIDown AS (SELECT instance, t, 0.0 AS value FROM status WHERE value = 0),
runs_APIDown AS (
  SELECT instance, t, value, epoch(t) / 15 - row_number() OVER (PARTITION BY instance ORDER BY t) AS island
  FROM cond_APIDown
),
spans_APIDown AS (
  SELECT instance, t, value, min(t) OVER (PARTITION BY instance, island) AS active_at,
         max(t) OVER (PARTITION BY instance, island) AS last_t
  FROM runs_APIDown
),
alerts_APIDown AS (
  SELECT 'APIDown' AS alertname, 'critical' AS severity, instance, t,
         CASE WHEN t - active_at >= INTERVAL 60 SECOND THEN 'firing' ELSE 'pending' END AS state,
         active_at, CAST(value AS DOUBLE) AS value
  FROM spans_APIDown
  UNION ALL
  SELECT DISTINCT 'APIDown', 'critical', instance, last_t + INTERVAL 15 SECOND, 'resolved', active_at,
         CAST(NULL AS DOUBLE)
  FROM spans_APIDown
  WHERE last_t - active_at >= INTERVAL 60 SECOND
    AND last_t + INTERVAL 15 SECOND <= TIMESTAMPTZ '2026-03-15 06:00:00+00'
),
cond_APIRecovered AS (
  SELECT s.instance, s.t, 1.0 AS value FROM status s JOIN flag f ON f.instance = s.instance AND f.t = s.t
  WHERE s.value = 1 AND f.value > 0
),
runs_APIRecovered AS (
  SELECT instance, t, value, epoch(t) / 15 - row_number() OVER (PARTITION BY instance ORDER BY t) AS island
  FROM cond_APIRecovered
),
spans_APIRecovered AS (
  SELECT instance, t, value, min(t) OVER (PARTITION BY instance, island) AS active_at,
         max(t) OVER (PARTITION BY instance, island) AS last_t
  FROM runs_APIRecovered
),
alerts_APIRecovered AS (
  SELECT 'APIRecovered' AS alertname, 'info' AS severity, instance, t,
         CASE WHEN t - active_at >= INTERVAL 300 SECOND THEN 'firing' ELSE 'pending' END AS state,
         active_at, CAST(value AS DOUBLE) AS value
  FROM spans_APIRecovered
  UNION ALL
  SELECT DISTINCT 'APIRecovered', 'info', instance, last_t + INTERVAL 15 SECOND, 'resolved', active_at,
         CAST(NULL AS DOUBLE)
  FROM spans_APIRecovered
  WHERE last_t - active_at >= INTERVAL 300 SECOND
    AND last_t + INTERVAL 15 SECOND <= TIMESTAMPTZ '2026-03-15 06:00:00+00'
),
r AS (
  SELECT t, sum(value) FILTER (WHERE regexp_full_match(status, '5..')) AS a, sum(value) AS b,
         count(*) FILTER (WHERE regexp_full_match(status, '5..')) AS n5
  FROM rates WHERE metric = 'http_requests_total' GROUP BY t
),
cond_HighErrorRate AS (
  SELECT '' AS instance, t, a / b AS value FROM r WHERE n5 > 0 AND b <> 0 AND a / b > 0.05
),
runs_HighErrorRate AS (
  SELECT instance, t, value, epoch(t) / 15 - row_number() OVER (PARTITION BY instance ORDER BY t) AS island
  FROM cond_HighErrorRate
),
spans_HighErrorRate AS (
  SELECT instance, t, value, min(t) OVER (PARTITION BY instance, island) AS active_at,
         max(t) OVER (PARTITION BY instance, island) AS last_t
  FROM runs_HighErrorRate
),
alerts_HighErrorRate AS (
  SELECT 'HighErrorRate' AS alertname, 'warning' AS severity, instance, t,
         CASE WHEN t - active_at >= INTERVAL 120 SECOND THEN 'firing' ELSE 'pending' END AS state,
         active_at, CAST(value AS DOUBLE) AS value
  FROM spans_HighErrorRate
  UNION ALL
  SELECT DISTINCT 'HighErrorRate', 'warning', instance, last_t + INTERVAL 15 SECOND, 'resolved', active_at,
         CAST(NULL AS DOUBLE)
  FROM spans_HighErrorRate
  WHERE last_t - active_at >= INTERVAL 120 SECOND
    AND last_t + INTERVAL 15 SECOND <= TIMESTAMPTZ '2026-03-15 06:00:00+00'
),
b AS (
  SELECT '' AS grp, t, CASE WHEN le = '+Inf' THEN 'inf'::DOUBLE ELSE CAST(le AS DOUBLE) END AS bound,
         sum(value) AS c
  FROM rates WHERE metric = 'http_request_duration_seconds_bucket' AND TRUE
  GROUP BY ALL
),
m AS (
  SELECT *, max(c) OVER (PARTITION BY grp, t ORDER BY bound ROWS UNBOUNDED PRECEDING) AS cm
  FROM b
),
m2 AS (
  SELECT *, lag(bound) OVER (PARTITION BY grp, t ORDER BY bound) AS prev_bound,
            lag(cm) OVER (PARTITION BY grp, t ORDER BY bound) AS prev_cm,
            max(CASE WHEN bound = 'inf'::DOUBLE THEN cm END) OVER (PARTITION BY grp, t) AS total,
            count(*) OVER (PARTITION BY grp, t) AS nb
  FROM m
),
qs(q) AS (VALUES (0.95)),
first_hit AS (
  SELECT grp, t, qs.q,
         arg_min(struct_pack(bound := bound, prev_bound := prev_bound, cm := cm, prev_cm := prev_cm), bound)
           FILTER (WHERE cm >= qs.q * total - 1e-9 * total) AS h,
         any_value(total) AS total, any_value(nb) AS nb
  FROM m2, qs GROUP BY ALL
),
quantiles AS (
  SELECT grp, t, CAST(q AS DOUBLE) AS q,
         CASE WHEN total IS NULL OR total <= 0 OR nb < 2 OR h IS NULL THEN NULL
              WHEN h.bound = 'inf'::DOUBLE THEN 5.0
              ELSE coalesce(h.prev_bound, 0) + (h.bound - coalesce(h.prev_bound, 0))
                   * (q * total - coalesce(h.prev_cm, 0)) / (h.cm - coalesce(h.prev_cm, 0)) END AS value
  FROM first_hit
),
cond_HighLatency AS (SELECT '' AS instance, t, value FROM quantiles WHERE value > 1.0),
runs_HighLatency AS (
  SELECT instance, t, value, epoch(t) / 15 - row_number() OVER (PARTITION BY instance ORDER BY t) AS island
  FROM cond_HighLatency
),
spans_HighLatency AS (
  SELECT instance, t, value, min(t) OVER (PARTITION BY instance, island) AS active_at,
         max(t) OVER (PARTITION BY instance, island) AS last_t
  FROM runs_HighLatency
),
alerts_HighLatency AS (
  SELECT 'HighLatency' AS alertname, 'warning' AS severity, instance, t,
         CASE WHEN t - active_at >= INTERVAL 120 SECOND THEN 'firing' ELSE 'pending' END AS state,
         active_at, CAST(value AS DOUBLE) AS value
  FROM spans_HighLatency
  UNION ALL
  SELECT DISTINCT 'HighLatency', 'warning', instance, last_t + INTERVAL 15 SECOND, 'resolved', active_at,
         CAST(NULL AS DOUBLE)
  FROM spans_HighLatency
  WHERE last_t - active_at >= INTERVAL 120 SECOND
    AND last_t + INTERVAL 15 SECOND <= TIMESTAMPTZ '2026-03-15 06:00:00+00'
),
history AS (
  SELECT * FROM alerts_APIDown UNION ALL SELECT * FROM alerts_APIRecovered
  UNION ALL SELECT * FROM alerts_HighErrorRate UNION ALL SELECT * FROM alerts_HighLatency
)
SELECT alertname, t,
       CASE WHEN count(*) FILTER (WHERE state = 'firing') > 0 THEN 'firing' ELSE 'resolved' END AS status,
       CAST(count(*) FILTER (WHERE state = 'firing') AS INTEGER) AS n_firing,
       CAST(count(*) FILTER (WHERE state = 'resolved') AS INTEGER) AS n_resolved,
       list_sort(list(instance)) AS instances
FROM history WHERE state IN ('firing', 'resolved') GROUP BY alertname, t

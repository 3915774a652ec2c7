-- APIRecovered alert states: up now, down within 30 minutes, held five minutes.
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
)
SELECT * FROM alerts_APIRecovered

-- APIDown alert states: up value 0, pending at once, firing after one minute.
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
down AS (SELECT instance, t FROM latest WHERE ts >= t - INTERVAL 300 SECOND AND value = 0),
runs AS (
  SELECT instance, t,
         epoch(t) / 15 - row_number() OVER (PARTITION BY instance ORDER BY t) AS island
  FROM down
),
spans AS (
  SELECT instance, t, min(t) OVER (PARTITION BY instance, island) AS active_at,
         max(t) OVER (PARTITION BY instance, island) AS last_t
  FROM runs
)
SELECT 'APIDown' AS alertname, 'critical' AS severity, instance, t,
       CASE WHEN t - active_at >= INTERVAL 60 SECOND THEN 'firing' ELSE 'pending' END AS state,
       active_at, 0.0 AS value
FROM spans
UNION ALL
SELECT DISTINCT 'APIDown', 'critical', instance, last_t + INTERVAL 15 SECOND, 'resolved', active_at, NULL
FROM spans
WHERE last_t - active_at >= INTERVAL 60 SECOND AND last_t + INTERVAL 15 SECOND <= TIMESTAMPTZ '2026-03-15 06:00:00+00'

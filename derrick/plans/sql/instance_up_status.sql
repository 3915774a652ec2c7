-- Whether each service instance is up at each tick, as UP or DOWN.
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
)
SELECT instance, t, value, CASE WHEN value = 1 THEN 'UP' WHEN value = 0 THEN 'DOWN' END AS text
FROM latest WHERE ts >= t - INTERVAL 300 SECOND

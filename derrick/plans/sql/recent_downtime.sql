-- Per instance and tick: 1 when seen down at any 15 s step of the last 30 minutes.
WITH up AS (SELECT DISTINCT instance, ts, CASE WHEN ok THEN 1.0 ELSE 0.0 END AS value
        FROM probes WHERE job = 'forecast-api'),
insts AS (SELECT DISTINCT instance FROM up),
ticks AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-15 00:00:00+00', TIMESTAMPTZ '2026-03-15 06:00:00+00',
                                INTERVAL 15 SECOND)) AS t
),
steps AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-14 23:30:00+00', TIMESTAMPTZ '2026-03-15 06:00:00+00',
                                INTERVAL 15 SECOND)) AS s
),
inner_points AS (
  SELECT i.instance, st.s, u.ts, CASE WHEN u.value = 0 THEN 1.0 ELSE 0.0 END AS down
  FROM insts i CROSS JOIN steps st
  ASOF JOIN up u ON u.instance = i.instance AND st.s >= u.ts
)
SELECT p.instance, tk.t, max(p.down) AS value
FROM ticks tk JOIN inner_points p ON p.s BETWEEN tk.t - INTERVAL 1800 SECOND AND tk.t
WHERE p.ts >= p.s - INTERVAL 300 SECOND
GROUP BY p.instance, tk.t

-- Current memory bytes of each application container at each tick.
WITH cs AS (SELECT DISTINCT metric, job, instance, id, coalesce(interface, '') AS interface, ts, value
       FROM container_samples),
ticks AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-15 00:00:00+00', TIMESTAMPTZ '2026-03-15 06:00:00+00',
                                INTERVAL 15 SECOND)) AS t
),
mem AS (SELECT * FROM cs WHERE metric = 'container_memory_usage_bytes'
          AND regexp_full_match(id, '/docker/[a-f0-9]{12,}')),
keys AS (SELECT DISTINCT instance, id FROM mem),
latest AS (
  SELECT k.instance, k.id, tk.t, m.ts, m.value FROM keys k CROSS JOIN ticks tk
  ASOF JOIN mem m ON m.instance = k.instance AND m.id = k.id AND tk.t >= m.ts
)
SELECT instance, id, substr(id, 9, 12) AS short_id, t, value
FROM latest WHERE ts >= t - INTERVAL 300 SECOND AND value IS NOT NULL

-- Runs of ticks above other thresholds, and how many would have fired after other hold times.
-- Reads the results error_ratio and latency_p95.
WITH tried AS (
  SELECT 'HighErrorRate' AS alertname, unnest([0.01, 0.03, 0.05, 0.08, 0.15])::DOUBLE AS threshold
  UNION ALL SELECT 'HighLatency', unnest([0.5, 1.0, 2.0])::DOUBLE
),
ticks AS (
  SELECT 'HighErrorRate' AS alertname, t, value FROM error_ratio UNION ALL SELECT 'HighLatency', t, value FROM latency_p95
),
above AS (
  SELECT alertname, threshold, t, t - INTERVAL 15 SECOND * row_number() OVER (PARTITION BY alertname, threshold ORDER BY t) AS run
  FROM ticks JOIN tried USING (alertname) WHERE round(value, 9) > threshold
),
held AS (
  SELECT alertname, threshold, hold_s, run, t, t >= min(t) OVER (PARTITION BY alertname, threshold, hold_s, run) + INTERVAL 1 SECOND * hold_s AS fires
  FROM above, (SELECT unnest([0, 60, 120, 300, 600])::INT AS hold_s)
),
runs AS (
  SELECT alertname, threshold, hold_s, run, count(*) FILTER (fires) AS n, min(t) FILTER (fires) AS first_fired FROM held GROUP BY ALL
)
SELECT alertname, threshold, h.hold_s, count(*) FILTER (n > 0) AS episodes, count(*) FILTER (n = 0) AS near_misses,
       coalesce(sum(n), 0)::BIGINT AS firing_ticks, min(first_fired) AS first_fired_at
FROM tried CROSS JOIN (SELECT unnest([0, 60, 120, 300, 600])::INT AS hold_s) h LEFT JOIN runs USING (alertname, threshold, hold_s)
GROUP BY ALL

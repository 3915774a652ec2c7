-- Stretches of consecutive failed scrapes per service instance, and restarts across them.
WITH p AS (SELECT DISTINCT instance, ts, ok FROM probes WHERE job = 'forecast-api'),
l AS (SELECT DISTINCT * FROM request_log WHERE job = 'forecast-api' AND status_code IS NOT NULL),
run_at AS (
  SELECT p.instance, p.ts, p.ok, l.run_id
  FROM p ASOF LEFT JOIN l ON p.instance = l.instance AND p.ts >= l.ts
),
numbered AS (
  SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END)
              OVER (PARTITION BY instance ORDER BY ts ROWS UNBOUNDED PRECEDING) AS g
  FROM run_at
),
gaps AS (
  SELECT instance, g, min(ts) AS gap_start, max(ts) AS last_failed, count(*) AS failed_scrapes
  FROM numbered WHERE NOT ok GROUP BY instance, g
),
oks AS (SELECT instance, g, ts, run_id FROM numbered WHERE ok)
SELECT 'forecast-api' AS job, gaps.instance, gap_start, last_failed, failed_scrapes,
       b.ts AS ok_before, a.ts AS ok_after, b.run_id AS run_before, a.run_id AS run_after,
       coalesce(b.run_id <> a.run_id, false) AS restarted
FROM gaps
LEFT JOIN oks b ON b.instance = gaps.instance AND b.g = gaps.g
LEFT JOIN oks a ON a.instance = gaps.instance AND a.g = gaps.g + 1

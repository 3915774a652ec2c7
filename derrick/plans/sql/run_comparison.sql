-- Each process run next to the one before it on its instance, route by route.
-- Reads the result request_observations.
WITH o AS (SELECT * FROM request_observations WHERE job = 'forecast-api'),
runs AS (
  SELECT instance, run_id, min(ts) AS started_at FROM o GROUP BY instance, run_id
),
pairs AS (
  SELECT *, lag(run_id) OVER (PARTITION BY instance ORDER BY started_at, run_id) AS previous_run_id FROM runs
),
rated AS (
  SELECT instance, run_id, handler_label, count(*) AS n, count(*) FILTER (status = '5xx') / count(*) AS e,
         list_sort(list(duration_s) FILTER (duration_s IS NOT NULL))[(95 * count(duration_s) + 99) // 100] AS p
  FROM o GROUP BY ALL
),
routes AS (
  SELECT DISTINCT p.*, r.handler_label FROM pairs p JOIN rated r
    ON r.instance = p.instance AND r.run_id IN (p.run_id, p.previous_run_id)
  WHERE p.previous_run_id IS NOT NULL
)
SELECT r.instance, r.run_id, r.handler_label, r.previous_run_id, r.started_at, coalesce(a.n, 0) AS requests,
       coalesce(b.n, 0) AS requests_before, a.e AS error_share, b.e AS error_share_before, a.p AS p95_s, b.p AS p95_s_before
FROM routes r
LEFT JOIN rated a ON a.instance = r.instance AND a.run_id = r.run_id AND a.handler_label = r.handler_label
LEFT JOIN rated b ON b.instance = r.instance AND b.run_id = r.previous_run_id AND b.handler_label = r.handler_label

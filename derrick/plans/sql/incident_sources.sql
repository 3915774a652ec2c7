-- Instances and routes of the bad requests of each fired error or latency alert.
-- Reads the results alert_episodes and request_observations.
WITH covered AS (
  SELECT e.alertname, e.active_at, o.instance, o.handler_label, o.ts,
         CASE WHEN e.alertname = 'HighErrorRate' THEN o.status = '5xx' ELSE coalesce(o.duration_s > 1, false) END AS is_bad
  FROM alert_episodes e JOIN request_observations o
    ON o.ts BETWEEN e.active_at - INTERVAL 300 SECOND AND e.last_firing
  WHERE e.alertname IN ('HighErrorRate', 'HighLatency')
),
counted AS (
  SELECT alertname, active_at, instance, handler_label, count(*) AS requests, count(*) FILTER (is_bad) AS bad,
         min(ts) FILTER (is_bad) AS first_bad
  FROM covered GROUP BY ALL
)
SELECT * EXCLUDE (first_bad), bad / nullif(sum(bad) OVER (PARTITION BY alertname, active_at), 0) AS bad_share, first_bad
FROM counted

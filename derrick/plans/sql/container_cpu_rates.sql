-- CPU seconds per second of each application container at each tick.
WITH cs AS (SELECT DISTINCT metric, job, instance, id, coalesce(interface, '') AS interface, ts, value
       FROM container_samples),
ticks AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-15 00:00:00+00', TIMESTAMPTZ '2026-03-15 06:00:00+00',
                                INTERVAL 15 SECOND)) AS t
),
cpu AS (SELECT instance, id, ts, value FROM cs WHERE metric = 'container_cpu_usage_seconds_total'
          AND regexp_full_match(id, '/docker/[a-f0-9]{12,}') AND value IS NOT NULL),
lagged_rates AS (
  SELECT *, lag(value) OVER w AS pv, lag(ts) OVER w AS pts
  FROM cpu
  WINDOW w AS (PARTITION BY instance, id ORDER BY ts)
),
win_rates AS (
  SELECT s.instance, s.id, tk.t, count(*) AS n,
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
  SELECT instance, id, t,
         delta * (span + CASE WHEN delta > 0 AND first_v >= 0 THEN least(head1, span * first_v / delta)
                              ELSE head1 END + tail) / span / 300 AS value
  FROM capped_rates
)
SELECT instance, id, substr(id, 9, 12) AS short_id, t, value FROM rates

-- Use of CPU and memory by each application container over its life, next to its host's.
-- Reads the result load_container_samples.
WITH live AS (SELECT * FROM load_container_samples WHERE NOT is_end),
cpu AS (SELECT * FROM live WHERE metric = 'container_cpu_usage_seconds_total'),
lives AS (
  SELECT instance, id, min(ts) AS first_seen, max(ts) AS last_seen,
         max(value) FILTER (metric = 'container_memory_usage_bytes') AS memory_peak
  FROM live WHERE regexp_full_match(id, '/docker/[a-f0-9]{12,}') GROUP BY ALL
),
steps AS (
  SELECT l.instance, l.id, c.id = '/' AS of_host, c.value, lag(c.value) OVER (PARTITION BY l.instance, l.id, c.id ORDER BY c.ts) AS before
  FROM lives l JOIN cpu c ON c.instance = l.instance AND c.id IN (l.id, '/') AND c.ts BETWEEN l.first_seen AND l.last_seen
),
used AS (
  SELECT instance, id,
         coalesce(sum(CASE WHEN value < before THEN value ELSE value - before END) FILTER (NOT of_host), 0) AS cpu_s,
         count(*) FILTER (NOT of_host AND value < before) AS resets,
         coalesce(sum(CASE WHEN value < before THEN value ELSE value - before END) FILTER (of_host), 0) AS host_cpu_s
  FROM steps GROUP BY ALL
)
SELECT l.instance, l.id, first_seen, last_seen, coalesce(cpu_s, 0) AS cpu_s, coalesce(resets, 0) AS resets, coalesce(host_cpu_s, 0) AS host_cpu_s,
       cpu_s / nullif(host_cpu_s, 0) AS cpu_share, memory_peak,
       (SELECT min(ts) FROM live m WHERE m.instance = l.instance AND m.id = l.id AND m.metric = 'container_memory_usage_bytes' AND m.value = l.memory_peak) AS peak_at
FROM lives l LEFT JOIN used u ON u.instance = l.instance AND u.id = l.id

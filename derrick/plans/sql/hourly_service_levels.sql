-- Availability, volume, error share and P95 latency per hour, for each instance and for the fleet.
-- Reads the results request_observations and target_up.
WITH observed AS (
  SELECT date_trunc('hour', ts) AS h, unnest([{'s': 'instance', 'i': instance}, {'s': 'fleet', 'i': ''}]) AS k, status, duration_s
  FROM request_observations WHERE job = 'forecast-api'
),
scraped AS (
  SELECT date_trunc('hour', ts) AS h, unnest([{'s': 'instance', 'i': instance}, {'s': 'fleet', 'i': ''}]) AS k, value
  FROM target_up WHERE job = 'forecast-api'
),
o AS (
  SELECT h, k, count(*) AS requests, count(*) FILTER (status = '5xx') / count(*) AS error_share,
         list_sort(list(duration_s) FILTER (duration_s IS NOT NULL))[(95 * count(duration_s) + 99) // 100] AS p95_s
  FROM observed GROUP BY h, k
),
p AS (SELECT h, k, count(*) AS probes, count(*) FILTER (value = 1) / count(*) AS availability FROM scraped GROUP BY h, k)
SELECT h AS hour_start, k.s AS scope, k.i AS instance, coalesce(probes, 0) AS probes, availability,
       coalesce(requests, 0) AS requests, error_share, p95_s
FROM o FULL JOIN p USING (h, k)

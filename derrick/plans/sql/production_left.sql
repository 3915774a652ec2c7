-- When the wells active on 2026-03-15 run dry, and what they produce before and after they close, day by day.
-- Reads the result load_well_catalog.
WITH active AS (
  SELECT id_well, field, active_to, base_prod::DECIMAL(18, 6) AS base, daily_decline::DECIMAL(18, 6) AS decline,
         date_diff('day', DATE '2026-03-15', active_to) AS last_open
  FROM load_well_catalog WHERE active_from <= DATE '2026-03-15' AND (active_to IS NULL OR active_to >= DATE '2026-03-15')
),
days AS (
  SELECT *, unnest(range(0, CASE WHEN decline > 0 THEN greatest(base / decline, 0)::BIGINT + 2 ELSE coalesce(last_open, 0) + 1 END)) AS k FROM active
),
produced AS (SELECT *, round(greatest(base - k * decline, 0), 2) AS prod FROM days),
wells AS (
  SELECT id_well, field, active_to, min(k) FILTER (prod = 0 AND k <= date_diff('day', DATE '2026-03-15', DATE '9999-12-31')) AS dry,
         coalesce(sum(prod) FILTER (last_open IS NULL OR k <= last_open), 0) AS before, coalesce(sum(prod) FILTER (k > last_open), 0) AS after
  FROM produced GROUP BY ALL
)
SELECT id_well, field, active_to, DATE '2026-03-15' + dry::INT AS dry_on,
       CASE WHEN active_to IS NOT NULL OR dry IS NOT NULL THEN before END::DOUBLE AS remaining, CASE WHEN dry IS NOT NULL THEN after END::DOUBLE AS left_behind
FROM wells

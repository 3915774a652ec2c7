-- A year of production of the wells active on 2026-03-15, by field and month.
-- Reads the result load_well_catalog.
WITH days AS (
  SELECT id_well, field, unnest(range(0, 1 + date_diff('day', DATE '2026-03-15', least(coalesce(active_to, DATE '2027-03-14'), DATE '2027-03-14'))))::INT AS k,
         base_prod::DECIMAL(18, 6) AS base, daily_decline::DECIMAL(18, 6) AS decline
  FROM load_well_catalog WHERE active_from <= DATE '2026-03-15' AND (active_to IS NULL OR active_to >= DATE '2026-03-15')
)
SELECT field, date_trunc('month', DATE '2026-03-15' + k)::DATE AS month, count(DISTINCT id_well) AS wells, count(*) AS well_days,
       sum(round(greatest(base - k * decline, 0), 2))::DOUBLE AS prod
FROM days GROUP BY ALL

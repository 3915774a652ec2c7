-- Accepted forecasts with days on which their well isn't active.
-- Reads the results daily_forecast and load_well_catalog.
SELECT f.request_id, f.id_well, count(*) AS days,
       count(*) FILTER (f.date < c.active_from OR coalesce(f.date > c.active_to, false)) AS outside_days,
       sum(f.prod) FILTER (f.date < c.active_from OR coalesce(f.date > c.active_to, false)) AS outside_prod
FROM daily_forecast f JOIN load_well_catalog c USING (id_well)
GROUP BY f.request_id, f.id_well HAVING outside_days > 0

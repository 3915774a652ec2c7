-- Ids with several raw rows: rows, versions, latest export and exact repeats.
WITH d AS (SELECT id_well, count(*) AS n FROM (SELECT DISTINCT * FROM wells) GROUP BY id_well)
SELECT w.id_well, count(*) AS rows, count(DISTINCT updated_at) AS versions,
       max(updated_at) AS latest, count(*) - any_value(d.n) AS exact_repeats
FROM wells w JOIN d USING (id_well)
GROUP BY w.id_well HAVING count(*) > 1

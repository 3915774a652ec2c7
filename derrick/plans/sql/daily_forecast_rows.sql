-- One linear-decline value per accepted request and day, computed on decimals.
WITH newest AS (
  SELECT * FROM wells
  QUALIFY row_number() OVER (PARTITION BY id_well ORDER BY updated_at DESC) = 1
),
checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(active_from, '[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [1-9])') AND substr(active_from, 1, 4) <> '0000' THEN TRY_CAST(split_part(active_from, '-', 1) || '-' || lpad(split_part(active_from, '-', 2), 2, '0') || '-' || lpad(trim(split_part(active_from, '-', 3)), 2, '0') AS DATE) END AS from_d,
    CASE WHEN regexp_full_match(active_to, '[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [1-9])') AND substr(active_to, 1, 4) <> '0000' THEN TRY_CAST(split_part(active_to, '-', 1) || '-' || lpad(split_part(active_to, '-', 2), 2, '0') || '-' || lpad(trim(split_part(active_to, '-', 3)), 2, '0') AS DATE) END AS to_d
  FROM newest
),
validated AS (
  SELECT *,
    CASE WHEN from_d IS NULL THEN 'bad_active_from'
         WHEN active_to IS NOT NULL AND active_to <> '' AND to_d IS NULL THEN 'bad_active_to'
         WHEN base_prod IS NULL THEN 'missing_base_prod'
         WHEN daily_decline IS NULL THEN 'missing_daily_decline' END AS reason
  FROM checked
),
catalog AS (SELECT id_well, base_prod, daily_decline FROM validated WHERE reason IS NULL),
req AS (SELECT DISTINCT request_id, authorized, id_well, date_start, date_end FROM forecast_requests),
parsed AS (
  SELECT r.*, c.id_well AS known, c.base_prod, c.daily_decline,
         CASE WHEN regexp_full_match(r.date_start, '[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [1-9])') AND substr(r.date_start, 1, 4) <> '0000' THEN TRY_CAST(split_part(r.date_start, '-', 1) || '-' || lpad(split_part(r.date_start, '-', 2), 2, '0') || '-' || lpad(trim(split_part(r.date_start, '-', 3)), 2, '0') AS DATE) END AS s, CASE WHEN regexp_full_match(r.date_end, '[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [1-9])') AND substr(r.date_end, 1, 4) <> '0000' THEN TRY_CAST(split_part(r.date_end, '-', 1) || '-' || lpad(split_part(r.date_end, '-', 2), 2, '0') || '-' || lpad(trim(split_part(r.date_end, '-', 3)), 2, '0') AS DATE) END AS e
  FROM req r LEFT JOIN catalog c ON r.id_well = c.id_well
),
outcome AS (
  SELECT *,
    CASE WHEN authorized IS NOT TRUE THEN 403
         WHEN id_well IS NULL OR date_start IS NULL OR date_end IS NULL THEN 422
         WHEN known IS NULL THEN 404
         WHEN s IS NULL OR e IS NULL OR s > e THEN 400 ELSE 200 END AS status,
    CASE WHEN authorized IS NOT TRUE THEN 'unauthorized'
         WHEN id_well IS NULL OR date_start IS NULL OR date_end IS NULL THEN 'missing_parameter'
         WHEN known IS NULL THEN 'unknown_well'
         WHEN s IS NULL THEN 'bad_date_start'
         WHEN e IS NULL THEN 'bad_date_end'
         WHEN s > e THEN 'bad_range' ELSE 'ok' END AS reason2
  FROM parsed
)
SELECT o.request_id, o.id_well, CAST(d.day AS DATE) AS date,
       CAST(round(greatest(CAST(o.base_prod AS DECIMAL(18,6))
             - CAST(date_diff('day', o.s, CAST(d.day AS DATE)) AS DECIMAL(18,0))
               * CAST(o.daily_decline AS DECIMAL(18,6)), 0), 2) AS DOUBLE) AS prod
FROM outcome o, LATERAL (SELECT unnest(generate_series(CAST(o.s AS TIMESTAMP), CAST(o.e AS TIMESTAMP), INTERVAL 1 DAY)) AS day) d
WHERE o.status = 200

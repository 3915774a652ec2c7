-- Per asked date: accepted requests and wells active that day.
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
wreq AS (SELECT DISTINCT request_id, authorized, date_query FROM well_requests),
wparsed AS (SELECT *, CASE WHEN regexp_full_match(date_query, '[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [1-9])') AND substr(date_query, 1, 4) <> '0000' THEN TRY_CAST(split_part(date_query, '-', 1) || '-' || lpad(split_part(date_query, '-', 2), 2, '0') || '-' || lpad(trim(split_part(date_query, '-', 3)), 2, '0') AS DATE) END AS q FROM wreq),
woutcome AS (
  SELECT request_id,
    CASE WHEN authorized IS NOT TRUE THEN 403 WHEN date_query IS NULL THEN 422
         WHEN q IS NULL THEN 400 ELSE 200 END AS status,
    CASE WHEN authorized IS NOT TRUE THEN 'unauthorized' WHEN date_query IS NULL THEN 'missing_parameter'
         WHEN q IS NULL THEN 'bad_date_query' ELSE 'ok' END AS reason,
    CASE WHEN authorized IS TRUE AND q IS NOT NULL THEN q END AS query_date
  FROM wparsed
),
asked AS (SELECT query_date, count(*) AS requests FROM woutcome WHERE status = 200 GROUP BY query_date)
SELECT a.query_date, a.requests,
       (SELECT count(*) FROM validated j WHERE j.reason IS NULL AND j.from_d <= a.query_date
          AND (j.to_d IS NULL OR a.query_date <= j.to_d)) AS active
FROM asked a

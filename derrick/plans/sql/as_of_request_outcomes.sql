-- Status, reason and parsed date of every as-of well request.
WITH wreq AS (SELECT DISTINCT request_id, authorized, date_query FROM well_requests),
wparsed AS (SELECT *, CASE WHEN regexp_full_match(date_query, '[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [1-9])') AND substr(date_query, 1, 4) <> '0000' THEN TRY_CAST(split_part(date_query, '-', 1) || '-' || lpad(split_part(date_query, '-', 2), 2, '0') || '-' || lpad(trim(split_part(date_query, '-', 3)), 2, '0') AS DATE) END AS q FROM wreq),
woutcome AS (
  SELECT request_id,
    CASE WHEN authorized IS NOT TRUE THEN 403 WHEN date_query IS NULL THEN 422
         WHEN q IS NULL THEN 400 ELSE 200 END AS status,
    CASE WHEN authorized IS NOT TRUE THEN 'unauthorized' WHEN date_query IS NULL THEN 'missing_parameter'
         WHEN q IS NULL THEN 'bad_date_query' ELSE 'ok' END AS reason,
    CASE WHEN authorized IS TRUE AND q IS NOT NULL THEN q END AS query_date
  FROM wparsed
)
SELECT request_id, status, reason,
  CASE reason
    WHEN 'unauthorized' THEN 'The call carries no valid key'
    WHEN 'missing_parameter' THEN 'No value was sent for date_query'
    WHEN 'bad_date_query' THEN 'date_query is no calendar day in year-month-day form'
    ELSE '' END AS detail,
  query_date
FROM woutcome

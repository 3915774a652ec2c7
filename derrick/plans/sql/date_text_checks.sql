-- Every distinct date text per source column with row count, validity and parsed date.
WITH t AS (
  SELECT 'wells.active_from' AS source, active_from AS text FROM wells
  UNION ALL SELECT 'wells.active_to', active_to FROM wells
  UNION ALL SELECT 'forecast_requests.date_start', date_start FROM forecast_requests
  UNION ALL SELECT 'forecast_requests.date_end', date_end FROM forecast_requests
  UNION ALL SELECT 'well_requests.date_query', date_query FROM well_requests
), c AS (SELECT source, text, count(*) AS rows FROM t WHERE text IS NOT NULL GROUP BY source, text)
SELECT source, text, (CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [1-9])') AND substr(text, 1, 4) <> '0000' THEN TRY_CAST(split_part(text, '-', 1) || '-' || lpad(split_part(text, '-', 2), 2, '0') || '-' || lpad(trim(split_part(text, '-', 3)), 2, '0') AS DATE) END) IS NOT NULL AS valid, CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [1-9])') AND substr(text, 1, 4) <> '0000' THEN TRY_CAST(split_part(text, '-', 1) || '-' || lpad(split_part(text, '-', 2), 2, '0') || '-' || lpad(trim(split_part(text, '-', 3)), 2, '0') AS DATE) END AS parsed, rows FROM c

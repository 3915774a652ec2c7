-- The current valid catalog: newest version per id, typed dates.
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
)
SELECT id_well, name, field, from_d AS active_from, to_d AS active_to,
       base_prod, daily_decline, updated_at
FROM validated WHERE reason IS NULL

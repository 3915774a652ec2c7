-- The cleaned request log: repeats once, scrape endpoint and NULL statuses dropped, labelled.
SELECT ts, job, instance, run_id,
       CASE WHEN handler IN ('/', '/health', '/docs', '/openapi.json', '/api/v1/wells',
                             '/api/v1/forecast', '/api/v1/debug/fail') THEN handler ELSE 'none' END AS handler_label,
       method, substr(CAST(status_code AS VARCHAR), 1, 1) || 'xx' AS status, duration_s
FROM (SELECT DISTINCT * FROM request_log)
WHERE handler <> '/metrics' AND status_code IS NOT NULL

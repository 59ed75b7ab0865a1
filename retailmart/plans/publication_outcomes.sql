SELECT
    tenant, dataset, if(ok, 'published', 'failed') AS status,
    if(ok, 'ai/' || tenant || '/data/' || dataset || '.parquet', NULL) AS remote_path,
    row_count,
    CASE
        WHEN bool_and(ok) OVER () THEN 'success'
        WHEN bool_or(ok) OVER () THEN 'partial'
        ELSE 'failed'
    END AS verdict
FROM (SELECT tenant, dataset, row_count, status = 'success' AS ok FROM {extraction_outcomes})

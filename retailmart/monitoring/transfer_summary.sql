WITH transfers AS (
    SELECT *, status = 'success' AS ok FROM log_entries WHERE kind IN ('upload', 'download')
)
SELECT
    run_id, kind, tenant, is_total, count(*) AS files,
    count(*) FILTER (ok) AS ok_files, count(*) FILTER (NOT ok) AS failed_files,
    count(*) FILTER (ok AND source_bytes <> copied_bytes) AS size_mismatches,
    coalesce(sum(copied_bytes) FILTER (ok), 0)::BIGINT AS bytes_copied,
    list_sort(list_distinct(list(if(ok, NULL, dataset)))) AS failed_datasets
FROM (
    SELECT *, false AS is_total FROM transfers
    UNION ALL SELECT * REPLACE (NULL AS tenant), true FROM transfers
)
GROUP BY run_id, kind, tenant, is_total

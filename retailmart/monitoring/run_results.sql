WITH steps AS (
    SELECT *, kind = 'extract' AS is_extract, status = 'success' AS ok
    FROM run_log
    WHERE kind IN ('extract', 'upload', 'download')
    QUALIFY row_number() OVER (
        PARTITION BY run_id, kind, tenant, dataset ORDER BY logged_at DESC, entry_id DESC) = 1
), jobs AS (
    SELECT * FROM run_log
    WHERE kind = 'job'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, entry_id DESC) = 1
)
SELECT run_id, j.status, j.error_text,
       count(*) FILTER (is_extract AND ok) AS extracts_ok,
       count(*) FILTER (is_extract AND NOT ok) AS extracts_failed,
       coalesce(sum(s.row_count) FILTER (is_extract AND ok), 0)::BIGINT AS total_rows,
       count(*) FILTER (NOT is_extract AND ok) AS transfers_ok,
       count(*) FILTER (NOT is_extract AND NOT ok) AS transfers_failed,
       coalesce(sum(s.copied_bytes) FILTER (NOT is_extract AND ok), 0)::BIGINT AS bytes_copied,
       coalesce(list_sort(list(concat(s.kind, ':', s.tenant, '/', s.dataset)) FILTER (NOT ok)), [])
           AS failed_steps
FROM (SELECT DISTINCT run_id FROM run_log)
LEFT JOIN jobs j USING (run_id)
LEFT JOIN steps s USING (run_id)
GROUP BY ALL

SELECT *, CASE WHEN failed = 0 THEN 'success' WHEN successful = 0 THEN 'failed' ELSE 'partial' END
    AS verdict
FROM (
    SELECT
        run_id, count(*) AS executions,
        count(*) FILTER (status = 'success') AS successful,
        count(*) FILTER (status <> 'success') AS failed,
        coalesce(sum(row_count) FILTER (status = 'success'), 0)::BIGINT AS total_rows,
        coalesce(sum(elapsed), 0) AS total_seconds,
        coalesce(
            list(concat(tenant, '/', dataset, ': ', error_text) ORDER BY entry_id)
                FILTER (status <> 'success'),
            []
        ) AS errors
    FROM log_entries
    WHERE kind = 'extract'
    GROUP BY run_id
)

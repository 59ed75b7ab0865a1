SELECT
    tenant, dataset, date_trunc('month', logged_at)::DATE AS month_start, count(*) AS executions,
    count(*) FILTER (status <> 'success') AS failures,
    last(row_count ORDER BY logged_at, entry_id) FILTER (status = 'success') AS row_count,
    last(col_count ORDER BY logged_at, entry_id) FILTER (status = 'success') AS col_count,
    avg(elapsed) AS mean_seconds, max(elapsed) AS max_seconds
FROM log_entries
WHERE kind = 'extract'
GROUP BY tenant, dataset, month_start

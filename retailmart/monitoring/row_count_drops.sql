SELECT
    entry_id, run_id, tenant, dataset, logged_at, row_count,
    max(row_count) OVER (
        PARTITION BY tenant, dataset ORDER BY logged_at, entry_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    ) AS usual_rows,
    row_count = 0 AS emptied
FROM log_entries
WHERE kind = 'extract' AND status = 'success'
    AND tenant IS NOT NULL AND dataset IS NOT NULL AND row_count IS NOT NULL
QUALIFY usual_rows > 0 AND 2 * row_count < usual_rows

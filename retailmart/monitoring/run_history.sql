SELECT
    run_id, row_number() OVER (ORDER BY started_at DESC, run_id) AS place, status, tenant,
    destination, started_at,
    if(status IN ('completed', 'failed'), logged_at, NULL) AS completed_at, error_text
FROM (
    SELECT *, min(logged_at) OVER (PARTITION BY run_id) AS started_at
    FROM log_entries
    WHERE kind = 'job'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, entry_id DESC) = 1
)

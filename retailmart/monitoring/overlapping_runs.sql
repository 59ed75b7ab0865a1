WITH spans AS (
    SELECT tenant, run_id, min(logged_at) AS first_seen, max(logged_at) AS last_seen
    FROM run_log
    GROUP BY ALL
)
SELECT run.*, count(*) AS others
FROM spans run
JOIN spans other ON other.tenant = run.tenant AND other.last_seen >= run.first_seen
    AND (other.first_seen, other.run_id) < (run.first_seen, run.run_id)
GROUP BY ALL

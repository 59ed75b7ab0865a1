WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY logged_at, entry_id) AS turn FROM log_entries
),
last_success AS (
    SELECT * FROM numbered WHERE status = 'success'
    QUALIFY turn = max(turn) OVER (PARTITION BY tenant, dataset, kind)
),
expected AS (
    SELECT tenant, unnest(['sales', 'products', 'inventory', 'customers', 'sellers', 'stores',
                           'seller_targets', 'store_targets']) AS dataset
    FROM enabled_tenants
)
SELECT
    x.tenant, x.dataset, e.logged_at AS extracted_at, e.row_count, u.logged_at AS uploaded_at,
    (
        SELECT count(*) FROM numbered n
        WHERE n.tenant = x.tenant AND n.dataset = x.dataset AND n.kind = 'extract'
            AND n.turn > coalesce(e.turn, 0)
    ) AS failures_since,
    coalesce(e.turn, 0) > coalesce(u.turn, 0) AS unpublished
FROM expected x
LEFT JOIN last_success e ON e.tenant = x.tenant AND e.dataset = x.dataset AND e.kind = 'extract'
LEFT JOIN last_success u ON u.tenant = x.tenant AND u.dataset = x.dataset AND u.kind = 'upload'

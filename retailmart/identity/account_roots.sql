WITH RECURSIVE accounts AS {account_parents},
descent (tenant, iclis, root, depth) AS (
    SELECT tenant, iclis, iclis, 0 FROM accounts WHERE parent IS NULL
    UNION ALL
    SELECT a.tenant, a.iclis, d.root, d.depth + 1
    FROM descent d JOIN accounts a ON a.tenant = d.tenant AND a.parent = d.iclis
)
SELECT tenant, iclis, parent, root, depth, root IS NULL AS loops
FROM accounts LEFT JOIN descent USING (tenant, iclis)

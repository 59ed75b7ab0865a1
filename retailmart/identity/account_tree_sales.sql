WITH RECURSIVE accounts AS {account_parents},
families (tenant, head, iclis) AS (
    SELECT tenant, iclis, iclis FROM accounts
    UNION
    SELECT f.tenant, f.head, a.iclis
    FROM families f JOIN accounts a ON a.tenant = f.tenant AND a.parent = f.iclis
)
SELECT
    f.tenant, f.head AS iclis, count(DISTINCT f.iclis) AS members,
    coalesce(sum(totas) FILTER (f.iclis = f.head), 0) AS own_net,
    coalesce(sum(totas), 0) AS family_net
FROM families f LEFT JOIN sale_lines s ON s.tenant = f.tenant AND s.iclis = f.iclis
GROUP BY f.tenant, f.head
HAVING members > 1

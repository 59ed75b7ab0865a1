WITH assigned AS (
    SELECT tenant, iclis, max(nullif(contavens, '')) AS seller, bool_or(inativas = 0) AS is_active
    FROM clean_parties WHERE iclis <> '' GROUP BY ALL
)
SELECT
    a.tenant, a.seller AS contavens, count(DISTINCT a.iclis) AS customers,
    count(DISTINCT a.iclis) FILTER (is_active) AS active, count(DISTINCT s.iclis) AS buyers,
    coalesce(sum(totas), 0) AS net, coalesce(sum(totas) FILTER (vends = seller), 0) AS own_net
FROM assigned a
LEFT JOIN sale_lines s ON s.tenant = a.tenant AND s.iclis = a.iclis AND year(s.datas) = 2024
WHERE a.seller IS NOT NULL
GROUP BY a.tenant, a.seller

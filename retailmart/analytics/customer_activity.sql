SELECT
    tenant, iclis, (DATE '2025-01-01' - max(sale_date))::INTEGER AS recency,
    count(DISTINCT sale_date) AS frequency, coalesce(sum(totas), 0) AS net
FROM sale_lines
WHERE iclis <> '' AND sale_date < DATE '2025-01-01'
GROUP BY ALL

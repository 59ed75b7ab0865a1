WITH monthly AS (
    SELECT
        tenant, emps, month_start, cpros,
        coalesce(sum(totas), 0) AS net, coalesce(sum(qtds), 0) AS quantity
    FROM sale_lines
    WHERE emps IS NOT NULL AND datas IS NOT NULL AND cpros <> ''
    GROUP BY ALL
)
SELECT
    tenant, emps, month_start,
    (row_number() OVER (PARTITION BY tenant, emps, month_start ORDER BY net DESC, cpros))::INTEGER
        AS place,
    cpros, dpros, net, quantity
FROM monthly
LEFT JOIN (SELECT tenant, cpros, max(dpros) AS dpros FROM clean_products GROUP BY ALL)
    USING (tenant, cpros)
QUALIFY place <= 10

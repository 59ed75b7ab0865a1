SELECT *, (net - cost)::DOUBLE / nullif(net, 0)::DOUBLE AS margin
FROM (
    SELECT
        tenant, (3 - grouping(emps) - grouping(month_start) - grouping(ggrus))::INTEGER AS depth,
        emps, month_start, ggrus, count(*) AS lines, count(DISTINCT nullif(iclis, '')) AS customers,
        coalesce(sum(qtds), 0) AS quantity, coalesce(sum(totas), 0) AS net,
        coalesce(sum(custos), 0) AS cost
    FROM sale_lines
    GROUP BY tenant, ROLLUP (emps, month_start, ggrus)
)

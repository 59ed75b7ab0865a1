WITH yearly AS (
    SELECT
        tenant, ggrus, cpros,
        coalesce(sum(qtds) FILTER (year(datas) = 2023), 0) AS q0,
        coalesce(sum(totas) FILTER (year(datas) = 2023), 0) AS n0,
        coalesce(sum(qtds) FILTER (year(datas) = 2024), 0) AS q1,
        coalesce(sum(totas) FILTER (year(datas) = 2024), 0) AS n1
    FROM sale_lines WHERE year(datas) IN (2023, 2024)
    GROUP BY ALL
)
SELECT
    tenant, ggrus, sum(n0) AS year_ago_net,
    sum(if(q0 > 0 AND q1 > 0, (q1 - q0) * (n0 / q0), 0)) AS from_quantity,
    sum(if(q0 > 0 AND q1 > 0, n1 - n0 - (q1 - q0) * (n0 / q0), 0)) AS from_price,
    sum(if(q0 <= 0 AND q1 > 0, n1 - n0, 0))::DOUBLE AS from_new,
    sum(if(q1 <= 0, n1 - n0, 0))::DOUBLE AS from_dropped,
    sum(n1) AS net
FROM yearly
GROUP BY ALL

WITH places AS (
    SELECT tenant, emps, cpros FROM stock_on_hand
    UNION SELECT tenant, emps, cpros FROM sale_lines WHERE year(datas) = 2024
),
held AS (SELECT tenant, emps, cpros, sum(sqtds) AS balance FROM stock_on_hand GROUP BY ALL),
moved AS (
    SELECT
        tenant, emps, cpros, sum(qtds) FILTER (year(datas) = 2024) AS pieces,
        max(sale_date) FILTER (qtds > 0) AS last_sale
    FROM sale_lines GROUP BY ALL
)
SELECT
    *, CASE WHEN on_hand <= 0 THEN 'out' WHEN sold <= 0 THEN 'idle' ELSE 'moving' END AS state,
    if(on_hand > 0 AND sold > 0, on_hand::DOUBLE * 366 / sold::DOUBLE, NULL) AS cover_days
FROM (
    SELECT
        tenant, emps, cpros, coalesce(balance, 0) AS on_hand, coalesce(pieces, 0) AS sold, last_sale
    FROM places
    LEFT JOIN held USING (tenant, emps, cpros)
    LEFT JOIN moved USING (tenant, emps, cpros)
    WHERE emps <> '' AND cpros <> ''
)

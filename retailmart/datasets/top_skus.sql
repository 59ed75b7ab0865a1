WITH eligible AS (
    SELECT tenant, cpros, sum(qtds) AS volume, count(DISTINCT sale_date) AS points
    FROM sale_lines
    WHERE cpros <> '' AND sale_date >= DATE '2023-01-02'
    GROUP BY ALL
    HAVING volume >= 10 AND points >= 10
)
SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY volume DESC, cpros) AS place
FROM eligible
QUALIFY place <= ceil(0.3 * count(*) OVER (PARTITION BY tenant))

WITH earners AS (
    SELECT tenant, cpros, sum(totas) AS net FROM sale_lines
    WHERE cpros <> '' AND sale_date >= DATE '2023-01-02'
    GROUP BY ALL HAVING net > 0
),
placed AS (
    SELECT
        *, row_number() OVER w AS place, sum(net) OVER w AS so_far,
        sum(net) OVER (PARTITION BY tenant) AS whole
    FROM earners
    WINDOW w AS (PARTITION BY tenant ORDER BY net DESC, cpros)
)
SELECT
    tenant, cpros, net, place, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE
        WHEN 100 * (so_far - net) < 80 * whole THEN 'A'
        WHEN 100 * (so_far - net) < 95 * whole THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM placed

WITH contents AS (
    SELECT
        *, count(*) OVER (PARTITION BY tenant, cpros) AS own_baskets,
        count(DISTINCT empdopnums) OVER (PARTITION BY tenant) AS all_baskets
    FROM (
        SELECT DISTINCT tenant, empdopnums, cpros FROM sale_lines
        WHERE qtds > 0 AND empdopnums <> '' AND cpros <> ''
    )
)
SELECT
    a.tenant, a.cpros AS product_a, b.cpros AS product_b, count(*) AS together,
    a.own_baskets AS baskets_a, b.own_baskets AS baskets_b,
    count(*) * a.all_baskets / (a.own_baskets * b.own_baskets) AS lift
FROM contents a
JOIN contents b ON a.tenant = b.tenant AND a.empdopnums = b.empdopnums AND a.cpros < b.cpros
GROUP BY a.tenant, a.cpros, b.cpros, a.own_baskets, b.own_baskets, a.all_baskets
HAVING together >= 3

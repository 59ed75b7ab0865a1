WITH per_seller AS (
    SELECT
        tenant, emps, vends, month_start, coalesce(sum(totbrts), 0) AS gross,
        coalesce(sum(valrats), 0) AS discount, coalesce(sum(valdescs - valrats), 0) AS gap,
        count(*) FILTER (abs(valdescs - valrats) > 0.01) AS gap_lines
    FROM sale_lines GROUP BY ALL
),
per_store AS (
    SELECT
        tenant, emps, month_start,
        if(sum(totbrts) > 0, coalesce(sum(valrats), 0)::DOUBLE / sum(totbrts)::DOUBLE, NULL) AS rate
    FROM sale_lines GROUP BY ALL
)
SELECT v.*, if(gross > 0, discount::DOUBLE / gross::DOUBLE, NULL) AS seller_rate, rate AS store_rate
FROM per_seller v
JOIN per_store s ON s.tenant = v.tenant AND s.emps IS NOT DISTINCT FROM v.emps
    AND s.month_start IS NOT DISTINCT FROM v.month_start

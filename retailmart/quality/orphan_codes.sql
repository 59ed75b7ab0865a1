WITH used (tenant, link, code, target) AS (
    SELECT tenant, 'movements.emps', emps, 'store' FROM clean_movements
    UNION ALL SELECT tenant, 'movements.empdopnums', empdopnums, 'header' FROM clean_movements
    UNION ALL SELECT tenant, 'movements.iclis', iclis, 'party' FROM clean_movements
    UNION ALL SELECT tenant, 'movements.vends', vends, 'party' FROM clean_movements
    UNION ALL SELECT tenant, 'movements.cpros', cpros, 'product' FROM clean_movements
    UNION ALL SELECT tenant, 'stock_balances.estos', estos, 'party' FROM clean_balances
    UNION ALL SELECT tenant, 'stock_balances.cpros', cpros, 'product' FROM clean_balances
    UNION ALL SELECT tenant, 'parties.contaprinc', contaprinc, 'party' FROM clean_parties
    UNION ALL SELECT tenant, 'product_master.moecusfs', moecusfs, 'currency' FROM clean_products
),
existing (tenant, code, target, found) AS (
    SELECT tenant, cemps, 'store', true FROM clean_companies
    UNION SELECT tenant, empdopnums, 'header', true FROM clean_headers
    UNION SELECT tenant, iclis, 'party', true FROM clean_parties
    UNION SELECT tenant, cpros, 'product', true FROM clean_products
    UNION SELECT tenant, cmoes, 'currency', true FROM clean_rates
)
SELECT
    tenant, link, count(*) AS total_rows,
    count(*) FILTER (coalesce(code, '') = '') AS blank_rows,
    count(*) FILTER (code <> '' AND found IS NULL) AS orphan_rows,
    count(DISTINCT code) FILTER (code <> '' AND found IS NULL) AS orphans
FROM used LEFT JOIN existing USING (tenant, code, target)
GROUP BY ALL

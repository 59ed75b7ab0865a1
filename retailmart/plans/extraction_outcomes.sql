WITH built AS (
    SELECT tenant, 'sales' AS dataset FROM {sales}
    UNION ALL SELECT tenant, 'products' FROM {products}
    UNION ALL SELECT tenant, 'inventory' FROM {inventory}
    UNION ALL SELECT tenant, 'customers' FROM {customers}
    UNION ALL SELECT tenant, 'sellers' FROM {sellers}
    UNION ALL SELECT tenant, 'stores' FROM {stores}
    UNION ALL SELECT tenant, 'seller_targets' FROM {seller_targets}
    UNION ALL SELECT tenant, 'store_targets' FROM {store_targets}
),
failed AS (
    SELECT tenant, 'sales' AS dataset, true AS fails FROM sale_lines
    WHERE round(greatest(abs(totas), abs(valrats), abs(custos), abs(totbrts)), 3) >= 10000000
    UNION
    SELECT tenant, kind || '_targets', true FROM quotas
    WHERE trunc(cotas) NOT BETWEEN -2147483648 AND 2147483647
),
expected AS (
    SELECT
        tenant,
        unnest(['sales', 'products', 'inventory', 'customers', 'sellers', 'stores',
                'seller_targets', 'store_targets']) AS dataset,
        unnest([23, 34, 13, 39, 3, 3, 5, 4]) AS width
    FROM enabled_tenants
)
SELECT
    tenant, dataset, if(fails, 'failed', 'success') AS status,
    if(fails, NULL, coalesce(size, 0)) AS row_count, if(fails, NULL, width) AS col_count
FROM expected
LEFT JOIN (SELECT tenant, dataset, count(*) AS size FROM built GROUP BY ALL) USING (tenant, dataset)
LEFT JOIN failed USING (tenant, dataset)

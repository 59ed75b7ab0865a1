WITH keyed (tenant, lookup, code, copies, versions) AS (
    SELECT tenant, 'parties', iclis, count(*), count(DISTINCT t) FROM clean_parties t GROUP BY ALL
    UNION ALL
    SELECT tenant, 'product_master', cpros, count(*), count(DISTINCT t)
    FROM clean_products t GROUP BY ALL
    UNION ALL
    SELECT tenant, 'companies', cemps, count(*), count(DISTINCT t)
    FROM clean_companies t GROUP BY ALL
    UNION ALL
    SELECT tenant, 'operation_headers', empdopnums, count(*), count(DISTINCT t)
    FROM clean_headers t GROUP BY ALL
    UNION ALL
    SELECT tenant, 'code_lists.' || kind, codigos, count(*), count(DISTINCT t)
    FROM clean_codes t GROUP BY ALL
)
SELECT * FROM keyed WHERE code IS NOT NULL AND copies > 1

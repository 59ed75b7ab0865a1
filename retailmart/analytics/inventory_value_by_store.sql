SELECT
    tenant, emps, mercs, coalesce(sum(sqtds), 0) AS quantity,
    coalesce(sum(sqtds::DECIMAL(19, 3) * custofs * coalesce(rate, 1)), 0) AS cost_value,
    coalesce(sum(sqtds::DECIMAL(19, 3) * pvens * coalesce(rate, 1)), 0) AS sale_value,
    count(*) - count(custofs) AS unvalued_rows
FROM stock_on_hand
LEFT JOIN {valued_products} USING (tenant, cpros)
LEFT JOIN (SELECT tenant, cmoes, max(valos) AS rate FROM newest_quotes GROUP BY ALL)
    USING (tenant, cmoes)
GROUP BY ALL

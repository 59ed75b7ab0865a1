SELECT
    tenant, cmoes AS moecusfs, valos, datas AS quoted_at,
    (DATE '2025-01-01' - datas::DATE)::INTEGER AS age_days,
    coalesce(sum(sqtds::DECIMAL(19, 3) * custofs), 0)::DECIMAL(38, 9) AS cost_in_currency,
    coalesce(sum(sqtds::DECIMAL(19, 3) * custofs * coalesce(valos, 1)), 0) AS cost_value
FROM stock_on_hand
JOIN {valued_products} USING (tenant, cpros)
LEFT JOIN (SELECT tenant, cmoes, datas, max(valos) AS valos FROM newest_quotes GROUP BY ALL)
    USING (tenant, cmoes)
WHERE custofs IS NOT NULL
GROUP BY tenant, cmoes, valos, datas

SELECT tenant, cpros AS Cod_Prod, trunc(sum(qtds))::BIGINT AS Qtd, round(sum(totas), 3) AS Total_Liq
FROM (SELECT * FROM clean_movements SEMI JOIN reportable_groups USING (tenant, ggrus))
JOIN clean_products USING (tenant, cpros)
WHERE mercs IN ('PA', 'PRA')
GROUP BY ALL

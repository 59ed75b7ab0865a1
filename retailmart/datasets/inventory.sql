WITH matched AS (
    SELECT
        s.* REPLACE (sqtds::DECIMAL(19, 3) AS sqtds), g.descs, g.tipoinvs, account.rclis,
        p.pcuss, p.pvens, p.custofs, coalesce(r.valos, 1) AS rate
    FROM clean_balances s
    JOIN inventory_groups g ON g.tenant = s.tenant AND g.grupos = s.grupos
    LEFT JOIN clean_parties account ON account.tenant = s.tenant AND account.iclis = s.estos
    LEFT JOIN clean_products p ON p.tenant = s.tenant AND p.cpros = s.cpros
    LEFT JOIN (SELECT DISTINCT * FROM newest_quotes) r
        ON r.tenant = s.tenant AND r.cmoes = p.moecusfs
)
SELECT
    tenant, emps AS Empresa, grupos AS Cod_Gr_Est, max(descs) AS Desc_Gr_Est,
    estos AS Cod_Cta_Est, max(rclis) AS Desc_Cta_Est, tipoinvs::VARCHAR AS Tipo_inventario,
    cunis AS Unidade, cpros AS Cod_Prod, pcuss::VARCHAR AS Custo_Produto,
    pvens::VARCHAR AS Preco_Venda, trunc(sum(sqtds))::INTEGER AS Qtd,
    sum(sqtds * custofs * rate) AS Custo_Real, sum(sqtds * pvens * rate) AS Pr_Venda_Real
FROM matched
GROUP BY ALL

WITH failed AS (
    SELECT tenant FROM sale_lines
    WHERE round(greatest(abs(totas), abs(valrats), abs(custos), abs(totbrts)), 3) >= 10000000
)
SELECT
    m.tenant, m.emps AS Empresa, store.class AS Classificacao_Emp, m.dopes AS Operacao,
    m.tipoops::VARCHAR AS Tipo_operacao, m.numes AS No_Oper, m.datas::DATE AS "Data",
    m.iclis AS Cod_Cliente, m.rclis AS Nome_Cliente, m.vends AS Cod_Vend,
    seller.rclis AS Consultora, m.ggrus AS Grande_Grupo, m.cpros AS Cod_Prod,
    m.codbarras AS Cod_Barras, m.codtams AS Tamanho,
    trunc(sum(qtds))::BIGINT AS Qtd,
    sum(round(totas, 3)) AS Total_Liq,
    sum(round(valrats, 3)) AS Desconto,
    sum(valdescs - valrats) AS Desconto_validado,
    sum(round(custos, 3)) AS Custo,
    sum(round(totbrts, 3)) AS Total_Bruto,
    h.codevents AS Evento, campaign.descs AS Desc_Evento,
    concat(m.iclis, '-', m.datas::DATE) AS ID_Venda
FROM clean_movements m
JOIN reportable_groups g ON g.tenant = m.tenant AND g.ggrus = m.ggrus
LEFT JOIN clean_companies store ON store.tenant = m.tenant AND store.cemps = m.emps
LEFT JOIN clean_parties seller ON seller.tenant = m.tenant AND seller.iclis = m.vends
LEFT JOIN clean_headers h ON h.tenant = m.tenant AND h.empdopnums = m.empdopnums
LEFT JOIN clean_codes campaign
    ON campaign.tenant = m.tenant AND campaign.kind = 'campaign' AND campaign.codigos = h.codevents
WHERE m.tipoops < 90 AND m.tenant NOT IN (SELECT tenant FROM failed)
GROUP BY
    m.tenant, m.datas, m.emps, m.dopes, m.tipoops, m.numes, m.iclis, m.rclis, m.vends, m.ggrus,
    m.cpros, m.codbarras, m.codtams, store.class, seller.rclis, h.codevents, campaign.descs

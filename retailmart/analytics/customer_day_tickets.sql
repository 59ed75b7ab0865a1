WITH ticketed AS (SELECT *, concat(iclis, '-', sale_date) AS ID_Venda FROM sale_lines),
tickets AS (
    SELECT
        tenant, ID_Venda, count(*) AS lines, count(DISTINCT nullif(empdopnums, '')) AS operations,
        count(DISTINCT nullif(cpros, '')) AS products, coalesce(sum(qtds), 0) AS quantity,
        coalesce(sum(totas), 0) AS net, coalesce(sum(valrats), 0) AS discount
    FROM ticketed GROUP BY ALL
),
best AS (
    SELECT tenant, ID_Venda, vends AS main_seller
    FROM ticketed WHERE vends <> ''
    GROUP BY tenant, ID_Venda, vends
    QUALIFY row_number() OVER (
        PARTITION BY tenant, ID_Venda ORDER BY coalesce(sum(totas), 0) DESC, vends
    ) = 1
)
SELECT * FROM tickets LEFT JOIN best USING (tenant, ID_Venda)

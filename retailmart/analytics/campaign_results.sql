WITH tagged AS (
    SELECT
        s.*, min(sale_date) OVER (PARTITION BY tenant, iclis) AS first_date,
        (
            SELECT max(nullif(codevents, '')) FROM clean_headers h
            WHERE h.tenant = s.tenant AND h.empdopnums = s.empdopnums
        ) AS campaign
    FROM sale_lines s WHERE datas IS NOT NULL
),
described AS (
    SELECT tenant, codigos AS campaign, max(descs) AS description
    FROM clean_codes WHERE kind = 'campaign' GROUP BY ALL
)
SELECT
    tenant, campaign, year(datas)::INTEGER AS sale_year, description,
    count(DISTINCT nullif(iclis, '')) AS customers,
    count(DISTINCT nullif(iclis, '')) FILTER (sale_date = first_date) AS new_customers,
    coalesce(sum(totas), 0) AS net,
    coalesce(sum(valrats), 0)::DOUBLE / nullif(sum(totbrts), 0)::DOUBLE AS discount_rate
FROM tagged LEFT JOIN described USING (tenant, campaign)
GROUP BY ALL

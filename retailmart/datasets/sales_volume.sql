SELECT
    tenant, cpros, sale_date, coalesce(sum(qtds), 0) AS quantity, coalesce(sum(totas), 0) AS net,
    count(*) AS lines
FROM sale_lines
WHERE cpros <> '' AND datas IS NOT NULL
GROUP BY ALL

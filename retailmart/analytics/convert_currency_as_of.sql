WITH quotes AS {winning_quotes},
costs AS (
    SELECT tenant, cpros, pcuss::DECIMAL(19, 2) AS pcuss, moecusfs FROM clean_products
    QUALIFY row_number() OVER (
        PARTITION BY tenant, cpros ORDER BY pcuss DESC NULLS LAST, moecusfs DESC NULLS LAST
    ) = 1
),
costed AS (SELECT * FROM sale_lines JOIN costs USING (tenant, cpros) WHERE datas IS NOT NULL)
SELECT
    s.tenant, s.cpros, s.month_start,
    coalesce(sum(qtds * pcuss * coalesce(earlier.valos, 1)), 0) AS cost_then,
    coalesce(sum(qtds * pcuss * coalesce(newest.valos, 1)), 0) AS cost_now,
    count(*) - count(earlier.valos) AS unquoted_lines
FROM costed s
ASOF LEFT JOIN quotes earlier
    ON earlier.tenant = s.tenant AND earlier.cmoes = s.moecusfs AND s.datas >= earlier.datas
LEFT JOIN (SELECT tenant, cmoes, arg_max(valos, datas) AS valos FROM quotes GROUP BY ALL) newest
    ON newest.tenant = s.tenant AND newest.cmoes = s.moecusfs
GROUP BY ALL

WITH periods AS (
    SELECT
        tenant, emps, usuars, datinis::DATE AS first_day, datfins::DATE AS final_day,
        max(cotas) AS quota
    FROM clean_quotas
    WHERE kind = 'seller' AND emps IS NOT NULL AND usuars IS NOT NULL
        AND datinis IS NOT NULL AND datfins IS NOT NULL
    GROUP BY ALL
)
SELECT
    *, if(quota > 0, net::DOUBLE / quota::DOUBLE, NULL) AS attainment,
    (rank() OVER (PARTITION BY tenant, emps, first_day, final_day ORDER BY net DESC))::INTEGER
        AS place
FROM (
    SELECT p.*, coalesce(sum(totas), 0) AS net
    FROM periods p
    LEFT JOIN sale_lines s ON s.tenant = p.tenant AND s.emps = p.emps AND s.vends = p.usuars
        AND s.sale_date BETWEEN p.first_day AND p.final_day
    GROUP BY ALL
)

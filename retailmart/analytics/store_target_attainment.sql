SELECT *, if(target > 0, net::DOUBLE / target::DOUBLE, NULL) AS attainment
FROM (
    SELECT p.*, coalesce(sum(totas), 0) AS net
    FROM {store_periods} p
    LEFT JOIN sale_lines s ON s.tenant = p.tenant AND s.emps = p.emps
        AND s.sale_date BETWEEN p.first_day AND p.final_day
    GROUP BY ALL
)

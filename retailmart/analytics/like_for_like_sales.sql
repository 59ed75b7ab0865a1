WITH monthly AS (
    SELECT tenant, emps, month_start, coalesce(sum(totas), 0) AS amount
    FROM sale_lines WHERE emps <> ''
    GROUP BY ALL
),
year_ago AS (
    SELECT tenant, emps, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, amount AS earlier
    FROM monthly
)
SELECT
    tenant, month_start, count(amount) AS stores,
    coalesce(sum(amount), 0) AS net, coalesce(sum(earlier), 0) AS year_ago_net,
    count(amount + earlier) AS comparable_stores,
    coalesce(sum(amount) FILTER (earlier IS NOT NULL), 0) AS comparable_net,
    coalesce(sum(earlier) FILTER (amount IS NOT NULL), 0) AS comparable_year_ago_net,
    if(comparable_year_ago_net > 0,
        sum(amount - earlier)::DOUBLE / comparable_year_ago_net::DOUBLE, NULL) AS growth
FROM monthly FULL JOIN year_ago USING (tenant, emps, month_start)
WHERE month_start < DATE '2025-01-01'
GROUP BY tenant, month_start

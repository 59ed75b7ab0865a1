WITH daily AS (
    SELECT tenant, emps, sale_date, sum(totas) AS amount
    FROM sale_lines WHERE emps IS NOT NULL AND datas IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT tenant, emps, DATE '2023-01-02' + unnest(range(730))::INTEGER AS sale_date
    FROM (SELECT DISTINCT tenant, emps FROM daily)
),
paired AS (
    SELECT c.*, c.sale_date - d.sale_date AS days_ago, d.amount
    FROM calendar c JOIN daily d USING (tenant, emps)
)
SELECT *, if(year_ago_28_days > 0,
    (last_28_days - year_ago_28_days)::DOUBLE / year_ago_28_days::DOUBLE, NULL) AS growth
FROM (
    SELECT
        tenant, emps, sale_date,
        coalesce(sum(amount) FILTER (days_ago = 0), 0) AS net,
        coalesce(sum(amount) FILTER (days_ago BETWEEN 0 AND day(sale_date) - 1), 0)
            AS month_to_date,
        coalesce(sum(amount) FILTER (days_ago BETWEEN 0 AND 27), 0) AS last_28_days,
        coalesce(sum(amount) FILTER (days_ago BETWEEN 364 AND 391), 0) AS year_ago_28_days
    FROM paired
    GROUP BY tenant, emps, sale_date
)

WITH used AS (
    SELECT * FROM sale_lines
    WHERE cpros <> '' AND sale_date BETWEEN DATE '2023-01-02' AND DATE '2024-12-29'
),
calendar AS (
    SELECT tenant, cpros, DATE '2023-01-02' + 7 * unnest(range(104))::INTEGER AS week_start
    FROM (
        SELECT tenant, cpros FROM used GROUP BY tenant, cpros
        HAVING sum(qtds) >= 10 AND count(DISTINCT sale_date) >= 10
    )
),
weekly AS (
    SELECT tenant, cpros, week_start, coalesce(sum(qtds), 0) AS quantity
    FROM calendar
    LEFT JOIN (SELECT *, date_trunc('week', sale_date)::DATE AS week_start FROM used)
        USING (tenant, cpros, week_start)
    GROUP BY ALL
)
SELECT
    *, lag(quantity) OVER w AS previous_week, lag(quantity, 52) OVER w AS year_ago,
    (lag(quantity, 1) OVER w + lag(quantity, 2) OVER w + lag(quantity, 3) OVER w
        + lag(quantity, 4) OVER w)::DOUBLE / 4 AS mean_4_weeks
FROM weekly
WINDOW w AS (PARTITION BY tenant, cpros ORDER BY week_start)

WITH grouped AS (
    SELECT *, min(month_start) OVER (PARTITION BY tenant, iclis) AS cohort
    FROM sale_lines WHERE iclis <> '' AND sale_date < DATE '2025-01-01'
),
sizes AS (SELECT tenant, cohort, count(DISTINCT iclis) AS cohort_size FROM grouped GROUP BY ALL)
SELECT
    tenant, cohort, date_diff('month', cohort, month_start)::INTEGER AS months_since,
    count(DISTINCT iclis) AS customers, cohort_size,
    count(DISTINCT iclis) / cohort_size AS retention, coalesce(sum(totas), 0) AS net
FROM grouped JOIN sizes USING (tenant, cohort)
GROUP BY tenant, cohort, month_start, cohort_size

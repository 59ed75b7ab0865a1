SELECT
    tenant, emps, numes + 1 AS first_missing, lead(numes) OVER store - 1 AS last_missing,
    datas AS before_at, lead(datas) OVER store AS after_at
FROM (
    SELECT tenant, emps, numes, min(datas) AS datas
    FROM clean_movements WHERE emps IS NOT NULL AND numes IS NOT NULL
    GROUP BY ALL
)
WINDOW store AS (PARTITION BY tenant, emps ORDER BY numes)
QUALIFY first_missing <= last_missing

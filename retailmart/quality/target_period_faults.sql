WITH periods AS (
    SELECT
        tenant, kind, emps, usuars, datinis::DATE AS first_day, datfins::DATE AS final_day,
        min(cotas) AS least_amount, max(cotas) AS greatest_amount
    FROM clean_quotas
    WHERE emps IS NOT NULL AND datinis IS NOT NULL AND datfins IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT p.*, max(q.final_day) AS covered
    FROM periods p
    LEFT JOIN periods q ON q.tenant = p.tenant AND q.kind = p.kind AND q.emps = p.emps
        AND q.usuars IS NOT DISTINCT FROM p.usuars
        AND q.first_day <= q.final_day AND p.first_day <= p.final_day
        AND (q.first_day, q.final_day) < (p.first_day, p.final_day)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT
        * EXCLUDE (covered),
        if(first_day > final_day, ['reversed'], [])
        || if(least_amount <> greatest_amount, ['conflicting'], [])
        || if(first_day <= covered, ['overlap'], [])
        || if(first_day > covered + 1, ['gap'], []) AS faults
    FROM compared
)
WHERE len(faults) > 0

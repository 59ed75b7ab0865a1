SELECT tenant, emps, datinis::DATE AS first_day, datfins::DATE AS final_day, max(cotas) AS target
FROM clean_quotas
WHERE kind = 'store' AND emps IS NOT NULL AND datinis IS NOT NULL AND datfins IS NOT NULL
GROUP BY ALL

SELECT
    tenant, emps, month_start, count(*) AS repeated_lines, sum(surplus)::BIGINT AS surplus_lines,
    coalesce(sum(surplus * totas), 0) AS surplus_net
FROM (SELECT * EXCLUDE (posted_at), count(*) - 1 AS surplus FROM sale_lines GROUP BY ALL)
WHERE surplus > 0
GROUP BY ALL

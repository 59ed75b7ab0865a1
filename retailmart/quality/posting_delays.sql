SELECT tenant, delay_days, count(*) AS lines, coalesce(sum(totas), 0) AS net, share_arrived
FROM (
    SELECT
        *, (posted_at::DATE - sale_date)::INTEGER AS delay_days,
        cume_dist() OVER (PARTITION BY tenant ORDER BY posted_at::DATE - sale_date) AS share_arrived
    FROM sale_lines WHERE datas IS NOT NULL
)
GROUP BY ALL

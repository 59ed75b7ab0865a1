WITH occasions AS (
    SELECT tenant, iclis, occasion, max(happened) AS happened
    FROM (
        SELECT
            tenant, iclis, unnest(['birthday', 'wedding']) AS occasion,
            unnest([nascs::DATE, dtcasas::DATE]) AS happened
        FROM clean_parties WHERE inativas = 0 AND iclis <> ''
    )
    WHERE happened > DATE '1900-01-01' AND year(happened) < 2025
    GROUP BY ALL
)
SELECT
    tenant, iclis, occasion,
    make_date(2025, month(happened), if(strftime(happened, '%m%d') = '0229', 28, day(happened)))
        AS due_on,
    (2025 - year(happened))::INTEGER AS years_completed,
    (
        SELECT coalesce(sum(totas), 0) FROM sale_lines s
        WHERE s.tenant = o.tenant AND s.iclis = o.iclis
    ) AS lifetime_net
FROM occasions o
WHERE due_on <= DATE '2025-03-01'

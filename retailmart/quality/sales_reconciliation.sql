WITH judged AS (
    SELECT *, date_trunc('month', datas)::DATE AS month_start, CASE
        WHEN tipoops IS NULL OR tipoops >= 90 THEN 'other_type'
        WHEN NOT EXISTS (
            SELECT 1 FROM clean_codes c
            WHERE c.tenant = m.tenant AND c.kind = 'major_group' AND c.codigos = m.ggrus
        ) THEN 'unknown_group'
        WHEN NOT EXISTS (
            SELECT 1 FROM reportable_groups g WHERE g.tenant = m.tenant AND g.ggrus = m.ggrus
        ) THEN 'unreportable'
        ELSE 'kept'
    END AS outcome
    FROM clean_movements m
),
entered AS (
    SELECT tenant, month_start, outcome, count(*) AS lines, coalesce(sum(totas), 0) AS net
    FROM judged GROUP BY ALL
),
reported AS (
    SELECT m.tenant, m.month_start, m.outcome, count(*) AS lines, sum(totas) AS net
    FROM judged m
    JOIN reportable_groups g ON g.tenant = m.tenant AND g.ggrus = m.ggrus
    LEFT JOIN clean_companies s ON s.tenant = m.tenant AND s.cemps = m.emps
    LEFT JOIN clean_parties p ON p.tenant = m.tenant AND p.iclis = m.vends
    LEFT JOIN clean_headers h ON h.tenant = m.tenant AND h.empdopnums = m.empdopnums
    LEFT JOIN clean_codes c
        ON c.tenant = m.tenant AND c.kind = 'campaign' AND c.codigos = h.codevents
    WHERE m.outcome = 'kept'
    GROUP BY ALL
)
SELECT e.*, coalesce(r.lines, 0) AS reported_lines, coalesce(r.net, 0) AS reported_net
FROM entered e
LEFT JOIN reported r ON r.tenant = e.tenant AND r.outcome = e.outcome
    AND r.month_start IS NOT DISTINCT FROM e.month_start

WITH quotes AS (
    SELECT
        tenant, cmoes, datas, min(valos) AS low_rate, max(valos) AS high_rate,
        bool_or(valos IS NULL OR valos <= 0) AS unusable
    FROM clean_rates WHERE cmoes IS NOT NULL AND datas IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT q.*, p.high_rate AS previous_rate
    FROM quotes q
    ASOF LEFT JOIN (SELECT * FROM quotes WHERE high_rate > 0) p
        ON p.tenant = q.tenant AND p.cmoes = q.cmoes AND p.datas < q.datas
)
SELECT
    * EXCLUDE (unusable),
    if(unusable, ['unusable'], [])
    || if(low_rate <> high_rate, ['conflicting'], [])
    || if(high_rate > 0 AND abs(high_rate - previous_rate) * 10 > previous_rate, ['jump'], [])
        AS faults
FROM compared
WHERE len(faults) > 0

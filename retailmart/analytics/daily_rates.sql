WITH quotes AS {winning_quotes},
calendar AS (
    SELECT tenant, cmoes, DATE '2023-01-02' + unnest(range(730))::INTEGER AS rate_date
    FROM (SELECT DISTINCT tenant, cmoes FROM quotes)
)
SELECT c.*, q.valos, q.datas AS quoted_at, (c.rate_date - q.datas::DATE)::INTEGER AS age_days
FROM calendar c
ASOF JOIN quotes q
    ON q.tenant = c.tenant AND q.cmoes = c.cmoes AND (c.rate_date + 1)::TIMESTAMP > q.datas

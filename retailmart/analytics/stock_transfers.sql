WITH held AS (SELECT tenant, emps, cpros, sum(sqtds) AS balance FROM stock_on_hand GROUP BY ALL),
wanted AS (
    SELECT tenant, emps, cpros, sum(qtds) AS demand FROM sale_lines
    WHERE sale_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
    GROUP BY ALL
),
queued AS (
    SELECT *, sum(abs(surplus)) OVER (
        PARTITION BY tenant, cpros, sign(surplus) ORDER BY abs(surplus) DESC, emps
    ) AS upto
    FROM (
        SELECT tenant, emps, cpros, greatest(balance, 0) - greatest(demand, 0) AS surplus
        FROM held FULL JOIN wanted USING (tenant, emps, cpros)
        WHERE emps <> '' AND cpros <> ''
    )
)
SELECT
    tenant, cpros, giver.emps AS from_store, taker.emps AS to_store,
    least(giver.upto, taker.upto)
        - greatest(giver.upto - giver.surplus, taker.upto + taker.surplus) AS quantity
FROM queued giver JOIN queued taker USING (tenant, cpros)
WHERE giver.surplus > 0 AND taker.surplus < 0 AND quantity > 0

WITH levels AS (
    SELECT
        tenant, cpros, min(coalesce(qmins, 0))::DECIMAL(10, 3) AS minimum, max(qideal) AS ideal,
        (
            SELECT coalesce(sum(sqtds), 0) FROM stock_on_hand s
            WHERE s.tenant = p.tenant AND s.cpros = p.cpros
        ) AS on_hand
    FROM clean_policies p
    GROUP BY tenant, cpros
)
SELECT *, greatest(minimum, ideal) - on_hand AS to_order
FROM levels SEMI JOIN (SELECT * FROM clean_products WHERE situas = 1) USING (tenant, cpros)
WHERE on_hand < minimum

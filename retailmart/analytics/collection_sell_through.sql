WITH catalogue AS (
    SELECT tenant, cpros, max(colecoes) AS colecoes FROM clean_products
    WHERE cpros IS NOT NULL GROUP BY ALL
),
moved AS (
    SELECT tenant, cpros, sum(qtds) AS pieces, sum(totas) AS amount, bool_or(qtds > 0) AS bought
    FROM sale_lines GROUP BY ALL
),
held AS (SELECT tenant, cpros, sum(sqtds) AS balance FROM stock_on_hand GROUP BY ALL)
SELECT *, if(sold + on_hand > 0, sold::DOUBLE / (sold + on_hand)::DOUBLE, NULL) AS sell_through
FROM (
    SELECT
        tenant, colecoes, count(*) AS products, count(*) FILTER (bought IS NOT TRUE) AS never_sold,
        coalesce(sum(pieces), 0) AS sold, coalesce(sum(amount), 0) AS net,
        coalesce(sum(balance), 0) AS on_hand
    FROM catalogue LEFT JOIN moved USING (tenant, cpros) LEFT JOIN held USING (tenant, cpros)
    GROUP BY ALL
)

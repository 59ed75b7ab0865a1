SELECT
    tenant, codbarras, count(*) AS products,
    first(cpros ORDER BY uses DESC, cpros) AS usual_product,
    max(uses) AS usual_lines, (sum(uses) - max(uses))::BIGINT AS other_lines
FROM (
    SELECT tenant, codbarras, cpros, count(*) AS uses
    FROM clean_movements WHERE codbarras <> '' AND cpros <> ''
    GROUP BY ALL
)
GROUP BY ALL
HAVING products > 1

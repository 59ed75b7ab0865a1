WITH used AS (SELECT * FROM sale_lines WHERE datas IS NOT NULL AND iclis <> '' AND cpros <> ''),
returned AS (
    SELECT tenant, iclis, cpros, datas AS returned_at, -sum(qtds) AS quantity
    FROM used WHERE qtds < 0 GROUP BY ALL
)
SELECT
    r.*, p.datas AS bought_at, p.emps AS bought_in,
    (r.returned_at::DATE - p.sale_date)::INTEGER AS days_kept
FROM returned r
LEFT JOIN used p ON p.tenant = r.tenant AND p.iclis = r.iclis AND p.cpros = r.cpros
    AND p.qtds > 0 AND p.datas < r.returned_at
QUALIFY row_number() OVER (
    PARTITION BY r.tenant, r.iclis, r.cpros, r.returned_at ORDER BY p.datas DESC, p.emps NULLS LAST
) = 1

WITH sizes AS (
    SELECT
        tenant, cgrus, codtams,
        coalesce(sum(qtds) FILTER (qtds > 0), 0) AS sold,
        coalesce(sum(-qtds) FILTER (qtds < 0), 0) AS returned,
        greatest(sum(qtds), 0)::DOUBLE AS kept
    FROM sale_lines
    JOIN (SELECT tenant, cpros, max(cgrus) AS cgrus FROM clean_products GROUP BY ALL)
        USING (tenant, cpros)
    WHERE cgrus <> '' AND codtams <> '' AND sale_date BETWEEN '2023-01-02' AND '2024-12-31'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (kept),
    kept / nullif(sum(kept) OVER (PARTITION BY tenant, cgrus), 0) AS share,
    returned::DOUBLE / nullif(sold, 0)::DOUBLE AS return_rate
FROM sizes

WITH versions AS (
    SELECT tenant, iclis, rclis, contavens, endes, inativas, dtalts
    FROM clean_parties WHERE iclis <> ''
    QUALIFY row_number() OVER (
        PARTITION BY tenant, iclis, dtalts
        ORDER BY rclis DESC NULLS LAST, contavens DESC NULLS LAST, endes DESC NULLS LAST,
            inativas DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT * FROM versions
    QUALIFY (rclis, contavens, endes, inativas) IS DISTINCT FROM
        lag((rclis, contavens, endes, inativas))
            OVER (PARTITION BY tenant, iclis ORDER BY dtalts NULLS FIRST)
)
SELECT
    tenant, iclis, (row_number() OVER w)::INTEGER AS version_no, rclis, contavens, endes, inativas,
    dtalts AS valid_from, lead(dtalts) OVER w AS valid_to, lead(iclis) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY tenant, iclis ORDER BY dtalts NULLS FIRST)

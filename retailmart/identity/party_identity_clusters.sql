WITH RECURSIVE coded AS (SELECT * FROM clean_parties WHERE iclis <> ''),
clues AS (
    SELECT * FROM (
        SELECT tenant, iclis, regexp_replace(cpfs, '[^0-9]', '', 'g') AS clue FROM coded
        UNION
        SELECT tenant, iclis, lower(trim(emails)) FROM coded WHERE contains(emails, '@')
    )
    WHERE clue <> ''
    QUALIFY count(*) OVER (PARTITION BY tenant, clue) <= 10
),
links AS (
    SELECT tenant, a.iclis AS one, b.iclis AS other FROM clues a JOIN clues b USING (tenant, clue)
),
reached (tenant, iclis, other) AS (
    SELECT tenant, iclis, iclis FROM coded
    UNION
    SELECT r.tenant, r.iclis, l.other
    FROM reached r JOIN links l ON l.tenant = r.tenant AND l.one = r.other
)
SELECT tenant, iclis, min(other) AS cluster_code, count(*) AS members FROM reached GROUP BY ALL

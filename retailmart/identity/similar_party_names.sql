WITH people AS (
    SELECT DISTINCT tenant, iclis, upper(trim(cidas)) AS city, upper(trim(rclis)) AS name
    FROM clean_parties
    WHERE iclis <> '' AND trim(cidas) <> '' AND trim(rclis) <> ''
),
-- DuckDB counts edits in bytes, so every character in use is first given a one-byte stand-in.
alphabet AS (
    SELECT
        string_agg(letter, '' ORDER BY place) AS letters,
        string_agg(chr(place::INTEGER), '' ORDER BY place) AS stand_ins
    FROM (
        SELECT letter, row_number() OVER (ORDER BY letter) AS place
        FROM (SELECT DISTINCT unnest(string_split(name, '')) AS letter FROM people)
    )
),
spelt AS (
    SELECT *, translate(name, (SELECT letters FROM alphabet), (SELECT stand_ins FROM alphabet))
        AS spelling
    FROM people
)
SELECT
    a.tenant, a.iclis AS code_a, b.iclis AS code_b,
    min(levenshtein(a.spelling, b.spelling))::INTEGER AS distance
FROM spelt a JOIN spelt b ON a.tenant = b.tenant AND a.city = b.city AND a.iclis < b.iclis
GROUP BY ALL
HAVING distance <= 2

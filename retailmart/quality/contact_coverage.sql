WITH customers AS (
    SELECT
        tenant, iclis, max(nullif(contavens, '')) AS contavens,
        count(*) FILTER (len(list_distinct(regexp_extract_all(cpfs, '[0-9]'))) > 1) AS tax_ids,
        count(*) FILTER (nascs::DATE > DATE '1900-01-01') AS birth_dates,
        count(*) FILTER (contains(emails, '@')) AS mailboxes,
        count(*) FILTER (regexp_matches(faxs, '[0-9]')) AS mobiles,
        count(*) FILTER (endes <> '' AND ceps <> '') AS addresses
    FROM clean_parties WHERE iclis <> ''
    GROUP BY ALL
    HAVING bool_or(inativas = 0)
)
SELECT
    tenant, contavens, count(*) AS customers,
    count(*) FILTER (tax_ids > 0) AS with_tax_id,
    count(*) FILTER (birth_dates > 0) AS with_birth_date,
    count(*) FILTER (mailboxes > 0) AS with_email,
    count(*) FILTER (mobiles > 0) AS with_mobile,
    count(*) FILTER (addresses > 0) AS with_address,
    count(*) FILTER (mailboxes + mobiles + addresses = 0) AS unreachable
FROM customers
GROUP BY ALL

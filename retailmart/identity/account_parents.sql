SELECT own.tenant, own.iclis, max(other.iclis) AS parent
FROM clean_parties own
LEFT JOIN clean_parties other ON other.tenant = own.tenant AND other.iclis = own.contaprinc
    AND other.iclis <> '' AND other.iclis <> own.iclis
WHERE own.iclis <> ''
GROUP BY ALL

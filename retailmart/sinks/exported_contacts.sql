SELECT tenant, iclis, rclis, emails, endes, compls, cidas, nascs::DATE AS nascs, inativas
FROM clean_parties

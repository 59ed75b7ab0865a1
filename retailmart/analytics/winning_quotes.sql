SELECT tenant, cmoes, datas, max(valos) AS valos
FROM clean_rates
WHERE cmoes IS NOT NULL AND datas IS NOT NULL AND valos IS NOT NULL
GROUP BY ALL

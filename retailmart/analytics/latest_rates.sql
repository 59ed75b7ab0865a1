SELECT *, count(*) OVER (PARTITION BY tenant, cmoes) > 1 AS tied
FROM (SELECT tenant, cmoes, valos, datas, count(*) AS quotes FROM newest_quotes GROUP BY ALL)

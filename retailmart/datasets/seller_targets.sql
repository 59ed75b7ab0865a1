WITH entered AS (SELECT * FROM clean_quotas WHERE kind = 'seller')
SELECT
    tenant, emps AS Empresa, datinis::DATE AS Data_Inicio, datfins::DATE AS Data_Fim,
    usuars AS Usuario, trunc(max(cotas))::INTEGER AS Cota
FROM entered
WHERE tenant NOT IN (
    SELECT tenant FROM entered WHERE trunc(cotas) NOT BETWEEN -2147483648 AND 2147483647
)
GROUP BY tenant, emps, usuars, datinis, datfins

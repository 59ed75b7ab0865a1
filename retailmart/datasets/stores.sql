SELECT tenant, cemps AS Empresa, class AS Classificacao, razas AS RazaoSocial FROM clean_companies

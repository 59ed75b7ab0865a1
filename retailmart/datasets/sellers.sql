SELECT DISTINCT
    m.tenant, coalesce(p.grupos, '') AS Grupo, coalesce(m.vends, '') AS Cod_Funcionario,
    coalesce(p.rclis, 'Sem Vendedor') AS Nome
FROM clean_movements m
LEFT JOIN clean_parties p ON p.tenant = m.tenant AND p.iclis = m.vends

SELECT tenant, emps, numes, tipoops, datas, iclis, cpros, qtds, totas
FROM clean_movements
WHERE datas >= DATE '2025-01-01' - 730

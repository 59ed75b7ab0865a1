-- The conformed tables and shared rules that every other definition starts from.
WITH
clean_movements AS (
    SELECT * REPLACE (
        upper(rtrim(emps)) AS emps, upper(rtrim(iclis)) AS iclis, upper(rtrim(vends)) AS vends,
        upper(rtrim(ggrus)) AS ggrus, upper(rtrim(cpros)) AS cpros,
        upper(rtrim(codbarras)) AS codbarras, upper(rtrim(codtams)) AS codtams,
        upper(rtrim(empdopnums)) AS empdopnums, rtrim(dopes) AS dopes, rtrim(rclis) AS rclis)
    FROM movements
),
clean_headers AS (
    SELECT tenant, upper(rtrim(empdopnums)) AS empdopnums, upper(rtrim(codevents)) AS codevents
    FROM operation_headers
),
clean_parties AS (
    SELECT * REPLACE (
        upper(rtrim(iclis)) AS iclis, upper(rtrim(contaprinc)) AS contaprinc,
        upper(rtrim(grupos)) AS grupos, upper(rtrim(contavens)) AS contavens,
        rtrim(rclis) AS rclis, rtrim(sexos) AS sexos, rtrim(estcivils) AS estcivils,
        rtrim(fpubls) AS fpubls, rtrim(cpfs) AS cpfs, rtrim(cpfcs) AS cpfcs,
        rtrim(conjuges) AS conjuges, rtrim(ddds) AS ddds, rtrim(faxs) AS faxs,
        rtrim(tel1s) AS tel1s, rtrim(tel2s) AS tel2s, rtrim(tel3s) AS tel3s,
        rtrim(emails) AS emails, rtrim(ceps) AS ceps, rtrim(endes) AS endes, rtrim(nums) AS nums,
        rtrim(compls) AS compls, rtrim(bairs) AS bairs, rtrim(cidas) AS cidas,
        rtrim(estas) AS estas, rtrim(paises) AS paises)
    FROM parties
),
clean_products AS (
    SELECT * REPLACE (
        upper(rtrim(cpros)) AS cpros, upper(rtrim(colecoes)) AS colecoes,
        upper(rtrim(cgrus)) AS cgrus, upper(rtrim(sgrus)) AS sgrus, upper(rtrim(mercs)) AS mercs,
        upper(rtrim(codcors)) AS codcors, upper(rtrim(codscols)) AS codscols,
        upper(rtrim(codfinp)) AS codfinp, upper(rtrim(moecusfs)) AS moecusfs,
        rtrim(dpros) AS dpros, rtrim(metals) AS metals, rtrim(cftios) AS cftios,
        rtrim(cclass) AS cclass, rtrim(linhas) AS linhas)
    FROM product_master
),
clean_companies AS (
    SELECT tenant, upper(rtrim(cemps)) AS cemps, rtrim(class) AS class, rtrim(razas) AS razas
    FROM companies
),
clean_codes AS (
    SELECT * REPLACE (upper(rtrim(codigos)) AS codigos, rtrim(descs) AS descs) FROM code_lists
),
clean_balances AS (
    SELECT * REPLACE (
        upper(rtrim(emps)) AS emps, upper(rtrim(grupos)) AS grupos, upper(rtrim(estos)) AS estos,
        upper(rtrim(cunis)) AS cunis, upper(rtrim(cpros)) AS cpros)
    FROM stock_balances
),
clean_policies AS (SELECT * REPLACE (upper(rtrim(cpros)) AS cpros) FROM stock_policies),
clean_rates AS (SELECT * REPLACE (upper(rtrim(cmoes)) AS cmoes) FROM fx_rates),
clean_quotas AS (
    SELECT * REPLACE (upper(rtrim(emps)) AS emps, upper(rtrim(usuars)) AS usuars) FROM quotas
),
enabled_tenants AS (
    SELECT tenant, coalesce(nullif(bucket_name, ''), replace(lower(tenant), '_', '-')) AS bucket
    FROM tenants WHERE enabled
),
log_entries AS (SELECT DISTINCT * FROM run_log),
reportable_groups AS (
    SELECT tenant, codigos AS ggrus, descs FROM clean_codes
    WHERE kind = 'major_group' AND relgers <> 2
),
inventory_groups AS (
    SELECT tenant, codigos AS grupos, descs, tipoinvs FROM clean_codes
    WHERE kind = 'stock_group' AND tipoinvs IN (1, 2)
),
newest_quotes AS (
    SELECT * FROM clean_rates WHERE cmoes IS NOT NULL
    QUALIFY datas = max(datas) OVER (PARTITION BY tenant, cmoes)
),
sale_lines AS (
    SELECT *, datas::DATE AS sale_date, date_trunc('month', datas)::DATE AS month_start
    FROM clean_movements SEMI JOIN reportable_groups USING (tenant, ggrus)
    WHERE tipoops < 90
),
stock_on_hand AS (SELECT * FROM clean_balances SEMI JOIN inventory_groups USING (tenant, grupos))

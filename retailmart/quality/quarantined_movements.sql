SELECT * FROM (
    SELECT
        tenant, empdopnums, cpros, posted_at, totas,
        if(datas IS NULL, ['no_time'], [])
        || if(tipoops IS NULL, ['no_type'], [])
        || if(coalesce(cpros, '') = '', ['no_product'], [])
        || if(EXISTS (
            SELECT 1 FROM clean_codes c
            WHERE c.tenant = m.tenant AND c.kind = 'major_group' AND c.codigos = m.ggrus
        ), [], ['unknown_group'])
        || if(round(greatest(abs(totas), abs(valrats), abs(custos), abs(totbrts)), 3) >= 10000000,
            ['overflow'], [])
        || if(abs(totbrts - valrats - totas) > 0.01, ['unbalanced'], []) AS reasons
    FROM clean_movements m
)
WHERE len(reasons) > 0

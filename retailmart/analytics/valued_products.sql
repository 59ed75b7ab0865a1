SELECT tenant, cpros, custofs, pvens, moecusfs AS cmoes, mercs FROM clean_products
QUALIFY row_number() OVER (
    PARTITION BY tenant, cpros
    ORDER BY custofs DESC NULLS LAST, pvens DESC NULLS LAST, moecusfs DESC NULLS LAST,
        mercs DESC NULLS LAST
) = 1

WITH states AS (
    SELECT id_conta, dt_carga, [fl_status_analise, ds_escolaridade, ds_estado_civil, ds_complemento] AS profile
    FROM registrations
    WHERE id_conta IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_conta, dt_carga
        ORDER BY fl_status_analise DESC NULLS LAST, ds_escolaridade DESC NULLS LAST,
                 ds_estado_civil DESC NULLS LAST, ds_complemento DESC NULLS LAST
    )
), changes AS (
    FROM states QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY id_conta ORDER BY dt_carga)
)
SELECT id_conta, (row_number() OVER account)::INT AS version, profile[1] AS status, profile[2] AS escolaridade,
       profile[3] AS estadocivil, profile[4] AS cmpltologradouro, dt_carga AS valid_from,
       lead(dt_carga) OVER account AS valid_to
FROM changes
WINDOW account AS (PARTITION BY id_conta ORDER BY dt_carga)

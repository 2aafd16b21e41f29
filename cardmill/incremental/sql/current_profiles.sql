SELECT id_conta, fl_status_analise AS status, nu_cpf_cnpj AS cpfcnpj, ds_escolaridade AS escolaridade,
       ds_estado_civil AS estadocivil, ds_complemento AS cmpltologradouro, dt_cadastro, dt_carga
FROM registrations
WHERE id_conta IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_conta
    ORDER BY dt_carga DESC, dt_cadastro DESC NULLS LAST, status DESC NULLS LAST, cpfcnpj DESC NULLS LAST,
             escolaridade DESC NULLS LAST, estadocivil DESC NULLS LAST, cmpltologradouro DESC NULLS LAST
)

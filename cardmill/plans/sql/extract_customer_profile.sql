SELECT id_conta, fl_status_analise AS status, nu_cpf_cnpj AS cpfcnpj, ds_escolaridade AS escolaridade,
       ds_estado_civil AS estadocivil, ds_complemento AS cmpltologradouro, dt_cadastro
FROM registrations

SELECT DISTINCT id_conta, upper(md5(nu_cpf_cnpj)) AS id_pessoa, id_produto, ds_status_conta AS tx_status_conta,
       nu_dias_atraso AS qtd_dias_atraso
FROM accounts

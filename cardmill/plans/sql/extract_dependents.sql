SELECT person.id_dependente, id_conta, person.nm_dependente AS nomerazao, person.dt_cadastro AS dtainclusao,
       person.dt_nascimento AS dtanascfund, person.fl_status AS status, person.fl_sexo AS sexo,
       person.nu_cpf AS cpfcnpj
FROM (SELECT id_conta, unnest(dependentes) AS person FROM accounts)
WHERE person IS NOT NULL

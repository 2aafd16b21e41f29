WITH stated AS (
    SELECT *, nullif(ltrim(regexp_replace(nu_cpf_cnpj, '[^0-9]', '', 'g'), '0'), '') AS plain
    FROM (SELECT id_conta, nu_cpf_cnpj, 'accounts' AS table_name FROM accounts
          UNION SELECT id_conta, nu_cpf_cnpj, 'customer_master' FROM customer_master
          UNION SELECT id_conta, nu_cpf_cnpj, 'registrations' FROM registrations)
)
SELECT id_conta, table_name, nu_cpf_cnpj
FROM stated s
WHERE EXISTS (FROM stated other WHERE other.id_conta = s.id_conta AND other.plain <> s.plain)

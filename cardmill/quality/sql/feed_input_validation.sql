WITH bad AS (
    SELECT 'dt_cadastro' AS column_name, id_conta, dt_cadastro AS bad_value FROM registrations
    WHERE try_cast(regexp_extract(left(dt_cadastro, 10), '^\d{4}-\d\d?-\d\d?$') AS DATE) IS NULL
    UNION ALL
    SELECT 'dt_nascimento', id_conta, dt_nascimento FROM customer_master
    WHERE try_cast(regexp_extract(dt_nascimento, '^\d{4}-\d\d?-\d\d?$') AS DATE) IS NULL
    UNION ALL
    SELECT 'nu_cpf_cnpj', id_conta, nu_cpf_cnpj FROM customer_master
    WHERE NOT regexp_full_match(nu_cpf_cnpj, '\d{0,20}')
)
SELECT column_name, id_conta, bad_value, count(*) AS row_count FROM bad WHERE bad_value IS NOT NULL GROUP BY ALL

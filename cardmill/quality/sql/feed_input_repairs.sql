WITH dates AS (
    SELECT 'dt_cadastro' AS column_name, id_conta, dt_cadastro AS bad_value, left(dt_cadastro, 10) AS parsed
    FROM registrations
    UNION
    SELECT 'dt_nascimento', id_conta, dt_nascimento, dt_nascimento FROM customer_master
), days AS (
    SELECT *, regexp_extract(trim(bad_value, ' '), '^[^ T]*') AS day
    FROM dates
    WHERE try_cast(regexp_extract(parsed, '^\d{4}-\d\d?-\d\d?$') AS DATE) IS NULL
), repairs AS (
    SELECT column_name, id_conta, bad_value,
           CASE WHEN regexp_full_match(day, '\d{4}-\d\d?-\d\d?') THEN try_cast(day AS DATE)
                WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%d/%m/%Y')::DATE
           END::VARCHAR AS repaired
    FROM days
    UNION
    SELECT 'nu_cpf_cnpj', id_conta, nu_cpf_cnpj, regexp_replace(nu_cpf_cnpj, '[-./\s]', '', 'g') AS bare
    FROM customer_master
    WHERE bare <> nu_cpf_cnpj AND regexp_full_match(bare, '\d{11}|\d{14}')
)
FROM repairs
WHERE repaired IS NOT NULL

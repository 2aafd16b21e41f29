WITH candidates AS (
    SELECT id_conta, dt_cadastro, dt_nascimento, nu_cpf_cnpj,
           try_cast(regexp_extract(left(dt_cadastro, 10), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS registered,
           try_cast(regexp_extract(dt_nascimento, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS born
    FROM (SELECT DISTINCT * FROM customer_master)
    JOIN (SELECT DISTINCT id_conta, dt_cadastro FROM registrations WHERE dt_cadastro IS NOT NULL) USING (id_conta)
    WHERE id_conta IN (SELECT id_conta FROM phones) AND (registered IS NULL OR registered >= '2023-06-13')
)
SELECT id_conta,
       concat_ws('; ', CASE WHEN registered IS NULL THEN 'malformed registration date' END,
                       CASE WHEN dt_nascimento IS NOT NULL AND born IS NULL THEN 'malformed birth date' END,
                       CASE WHEN NOT regexp_full_match(nu_cpf_cnpj, '\d{0,20}') THEN 'malformed tax id' END) AS reason,
       dt_cadastro AS dtainclusao, dt_nascimento AS dtanascfund, nu_cpf_cnpj AS cpf_cnpj,
       DATE '2023-06-15' AS data_selecao
FROM candidates
WHERE reason <> ''

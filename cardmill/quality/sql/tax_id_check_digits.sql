WITH records AS (
    SELECT 'customer_master' AS table_name, id_conta AS record_id, nu_cpf_cnpj, fl_tipo_pessoa FROM customer_master
    UNION ALL
    SELECT 'business_applications', id_proposta, nu_cpf_cnpj, fl_tipo_pessoa FROM business_applications
), padded AS (
    SELECT *, translate(nu_cpf_cnpj, '.-/ ', '') AS bare, if(length(bare) > 11 OR fl_tipo_pessoa = 'J', 14, 11) AS size,
           if(regexp_full_match(bare, '[0-9]{1,14}'), lpad(bare, size, '0'), NULL) AS full_id,
           if(size = 14, [2, 3, 4, 5, 6, 7, 8, 9, 2, 3, 4, 5, 6], [2, 3, 4, 5, 6, 7, 8, 9, 10, 11]) AS weights,
           reverse(left(full_id, -2)) AS body
    FROM records WHERE nu_cpf_cnpj IS NOT NULL
), with_first AS (
    SELECT *, '00987654321'[(list_sum([body[n]::INT * weights[n] FOR n IN range(1, size - 1)]) % 11 + 1)::INT] || body AS longer
    FROM padded
), with_both AS (
    SELECT *, longer[1] || '00987654321'[(list_sum([longer[n]::INT * weights[n] FOR n IN range(1, size)]) % 11 + 1)::INT]
              AS expected_digits
    FROM with_first
)
SELECT DISTINCT table_name, record_id, nu_cpf_cnpj, full_id, expected_digits,
       CASE WHEN full_id IS NULL THEN 'malformed' WHEN full_id = repeat(full_id[1], size) THEN 'placeholder'
            WHEN right(full_id, 2) <> expected_digits THEN 'wrong' END AS problem
FROM with_both
WHERE problem IS NOT NULL

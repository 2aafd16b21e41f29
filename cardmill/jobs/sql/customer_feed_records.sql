-- The feed without its key, whose values are open.
WITH customers AS (
    SELECT DISTINCT *, try_cast(regexp_extract(dt_nascimento, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS born
    FROM customer_master
    WHERE (dt_nascimento IS NULL OR born IS NOT NULL)
      AND (nu_cpf_cnpj IS NULL OR regexp_full_match(nu_cpf_cnpj, '\d{0,20}'))
), top_phones AS (
    SELECT id_conta, list(telefone_celular ORDER BY telefone_celular DESC NULLS LAST) AS ranked
    FROM phones
    WHERE id_conta IS NOT NULL
    GROUP BY id_conta
), registered AS (
    SELECT DISTINCT id_conta, dt_cadastro,
           try_cast(regexp_extract(left(dt_cadastro, 10), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS dtainclusao
    FROM registrations
)
SELECT 'CARD' AS edi_source, nm_cliente AS nomerazao, nm_cliente AS fantasia, ds_email AS email,
       'CLIENTE' AS palavrachave, 'BRASIL' AS pais, cd_uf AS uf, left(nm_bairro, 50) AS bairro,
       left(nm_logradouro, 80) AS logradouro, nu_cep AS cep, nu_endereco AS nrologradouro,
       nu_cpf_cnpj AS cpf_cnpj, try_cast(right(nu_cpf_cnpj, 2) AS BIGINT) AS digcgccpf, born AS dtanascfund,
       'CARD' AS origem, 'SPARK' AS usuinclusao, fl_sexo AS sexo, left(nm_cidade, 30) AS cidade,
       fl_tipo_pessoa AS fisicajuridica, nu_rg AS inscricaorg, 'I' AS tipo_integracao, 'F' AS status_integracao,
       dtainclusao, DATE '2023-06-15' AS data_selecao, try_cast(left(nu_cpf_cnpj, -2) AS BIGINT) AS nrocgccpf,
       if(length(ranked[1]) >= 11, left(ranked[1], 2), '') AS foneddd1,
       if(length(ranked[1]) >= 11, substr(ranked[1], 3), '') AS fonenro1,
       if(length(ranked[2]) >= 11, left(ranked[2], 2), '') AS foneddd2,
       if(length(ranked[2]) >= 11, substr(ranked[2], 3), '') AS fonenro2
FROM customers JOIN registered USING (id_conta) JOIN top_phones USING (id_conta)
WHERE dtainclusao >= DATE '2023-06-13'

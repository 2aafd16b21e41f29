-- The queue after four daily runs, without its key.
WITH customers AS (
    SELECT DISTINCT *, try_cast(regexp_extract(dt_nascimento, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS born
    FROM customer_master
    WHERE (dt_nascimento IS NULL OR born IS NOT NULL)
      AND (nu_cpf_cnpj IS NULL OR regexp_full_match(nu_cpf_cnpj, '\d{0,20}'))
), runs AS (
    SELECT unnest(['2023-06-12', '2023-06-13', '2023-06-14', '2023-06-15'])::DATE AS data_selecao
), selected AS (
    SELECT DISTINCT data_selecao, id_conta, dt_cadastro,
           try_cast(regexp_extract(left(dt_cadastro, 10), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS dtainclusao
    FROM runs JOIN registrations ON dt_carga < data_selecao + TIME '12:35:00'
    WHERE dtainclusao >= data_selecao - 2 AND id_conta IN (SELECT id_conta FROM phones)
)
SELECT data_selecao, dtainclusao, nu_cpf_cnpj AS cpf_cnpj, nm_cliente AS nomerazao
FROM selected JOIN customers USING (id_conta)

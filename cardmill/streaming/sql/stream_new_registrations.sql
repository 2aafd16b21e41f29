WITH registered AS (
    SELECT id_conta, dt_carga,
           try_cast(regexp_extract(left(dt_cadastro, 10), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS dtainclusao
    FROM registrations
)
SELECT DISTINCT id_conta, dtainclusao, nu_cpf_cnpj AS cpf_cnpj, nm_cliente AS nomerazao, ds_email AS email
FROM registered JOIN customer_master USING (id_conta)
WHERE dt_carga::DATE - dtainclusao <= 2

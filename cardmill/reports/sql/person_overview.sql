WITH billing AS (
    SELECT id_conta, sum(vl_fatura) AS billed
    FROM (SELECT DISTINCT * FROM invoices)
    WHERE dt_vencimento BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
    GROUP BY id_conta
), buying AS (
    SELECT id_conta, sum(vl_venda) AS bought, min(dt_venda) AS first_time, max(dt_venda) AS last_time
    FROM (SELECT DISTINCT * FROM purchases)
    WHERE fl_status = 'A'
    GROUP BY id_conta
)
SELECT nu_cpf_cnpj AS id_pessoa, count(*) AS accounts, coalesce(sum(vl_limite), 0)::DECIMAL(28, 2) AS total_limit,
       max(nu_dias_atraso) AS qtd_dias_atraso,
       coalesce(sum(len([d FOR d IN dependentes IF d.fl_status = 'A'])), 0)::BIGINT AS active_dependents,
       coalesce(sum(billed), 0)::DECIMAL(28, 2) AS billed_this_month,
       coalesce(sum(bought), 0)::DECIMAL(28, 2) AS spent,
       min(first_time) AS dt_primeira_compra, max(last_time) AS dt_ultima_compra
FROM (SELECT DISTINCT * FROM accounts) LEFT JOIN billing USING (id_conta) LEFT JOIN buying USING (id_conta)
WHERE nu_cpf_cnpj <> ''
GROUP BY nu_cpf_cnpj

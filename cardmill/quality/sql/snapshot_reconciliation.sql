WITH days AS (
    SELECT DISTINCT id_conta, try_cast(regexp_extract(left(dt_cadastro, 10), '^\d{4}-\d\d?-\d\d?$') AS DATE)
    FROM registrations
), judged AS (
    SELECT vl_fatura, a.id_conta AS account,
           (SELECT count(DISTINCT [vl_faturamento_minimo]) FROM fee_products f
            WHERE f.id_produto IS NOT DISTINCT FROM a.id_produto) AS minimums,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_limits) l WHERE l.id_conta = a.id_conta) AS limits,
           (SELECT count(*) FROM days d WHERE d.id_conta = a.id_conta) AS registration_days
    FROM (SELECT DISTINCT * FROM invoices) i
    LEFT JOIN (SELECT DISTINCT id_conta, id_produto FROM accounts) a ON a.id_conta = i.id_conta
    WHERE dt_vencimento BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
)
SELECT CASE WHEN account IS NULL THEN 'no_account'
            WHEN minimums = 0 THEN 'no_product'
            WHEN greatest(minimums, limits, registration_days) > 1 THEN 'conflicting'
            ELSE 'single' END AS outcome,
       count(*) AS invoices, coalesce(sum(vl_fatura), 0)::DECIMAL(28, 2) AS billed
FROM judged
GROUP BY outcome

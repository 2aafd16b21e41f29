WITH due AS (
    SELECT DISTINCT * FROM invoices WHERE dt_vencimento BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
), compared AS (
    SELECT id_conta, id_produto,
           (SELECT coalesce(sum(vl_fatura), 0)::DECIMAL(28, 2) FROM due WHERE due.id_conta = a.id_conta) AS billed,
           min(vl_faturamento_minimo) AS minimum
    FROM accounts a JOIN fee_products USING (id_produto)
    GROUP BY id_conta, id_produto
)
SELECT *, if(billed >= minimum, 0, minimum - billed)::DECIMAL(28, 2) AS shortfall FROM compared

WITH cycles AS (
    SELECT id_conta, dt_vencimento, coalesce(sum(vl_fatura), 0)::DECIMAL(28, 2) AS billed
    FROM (SELECT DISTINCT * FROM invoices)
    WHERE id_conta IS NOT NULL AND dt_vencimento IS NOT NULL
    GROUP BY ALL
), assigned AS (
    SELECT id_venda, id_conta, vl_venda, min(dt_vencimento) AS dt_vencimento
    FROM purchases JOIN cycles USING (id_conta)
    WHERE fl_status = 'A' AND dt_vencimento >= dt_venda::DATE + 10
    GROUP BY ALL
)
SELECT id_conta, dt_vencimento, billed, count(id_venda) AS purchases,
       coalesce(sum(vl_venda), 0)::DECIMAL(28, 2) AS purchased, (billed - purchased)::DECIMAL(28, 2) AS difference
FROM cycles LEFT JOIN assigned USING (id_conta, dt_vencimento)
GROUP BY id_conta, dt_vencimento, billed

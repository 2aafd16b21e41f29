SELECT id_conta, dt_vencimento, vl_fatura, count(DISTINCT id_fatura) AS invoices,
       min(id_fatura) AS first_invoice, max(id_fatura) AS last_invoice
FROM invoices
WHERE id_conta IS NOT NULL AND dt_vencimento IS NOT NULL AND vl_fatura IS NOT NULL
GROUP BY ALL
HAVING first_invoice < last_invoice

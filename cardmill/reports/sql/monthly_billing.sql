WITH settled AS (
    SELECT *, (SELECT sum(vl_pagamento) FROM payments p WHERE p.id_fatura = i.id_fatura) AS paid_ever,
           (SELECT sum(vl_pagamento) FROM payments p
            WHERE p.id_fatura = i.id_fatura
              AND date_trunc('month', dt_pagamento) = date_trunc('month', dt_vencimento)) AS paid_then
    FROM (SELECT DISTINCT * FROM invoices) i
    WHERE dt_vencimento IS NOT NULL
)
SELECT concat(year(dt_vencimento), month(dt_vencimento)) AS year_month, id_produto, count(*) AS invoices,
       coalesce(sum(vl_fatura), 0)::DECIMAL(28, 2) AS billed, coalesce(sum(paid_ever), 0)::DECIMAL(28, 2) AS paid,
       coalesce(sum(paid_then), 0)::DECIMAL(28, 2) AS paid_in_month
FROM settled LEFT JOIN (SELECT DISTINCT id_conta, id_produto FROM accounts) USING (id_conta)
GROUP BY ALL

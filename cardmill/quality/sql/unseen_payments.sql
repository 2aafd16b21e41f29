WITH compared AS (
    SELECT i.id_fatura, i.id_conta, vl_fatura AS vlr_fatura,
           CASE WHEN bool_or(p.id_conta = i.id_conta) FILTER (dt_pagamento >= '2023-06-01')
                THEN coalesce(sum(vl_pagamento) FILTER (dt_pagamento >= '2023-06-01'), 0) END::DECIMAL(28, 2) AS vlr_pago,
           coalesce(sum(vl_pagamento) FILTER (dt_pagamento < '2023-06-01'), 0)::DECIMAL(28, 2) AS paid_earlier,
           coalesce(sum(vl_pagamento), 0)::DECIMAL(28, 2) AS paid
    FROM (SELECT DISTINCT * FROM invoices) i
    JOIN payments p ON p.id_fatura = i.id_fatura
    WHERE i.id_conta IS NOT NULL AND dt_vencimento BETWEEN '2023-06-01' AND '2023-06-30' AND dt_pagamento < '2023-07-01'
    GROUP BY ALL
)
FROM compared
WHERE paid <> coalesce(vlr_pago, 0)
  AND id_conta IN (SELECT id_conta FROM accounts a JOIN fee_products f ON a.id_produto IS NOT DISTINCT FROM f.id_produto)

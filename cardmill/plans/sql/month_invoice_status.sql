WITH paid AS (
    SELECT DISTINCT id_fatura, id_conta, coalesce(sum(vl_pagamento) OVER invoice, 0)::DECIMAL(28, 2) AS vlr_pago,
           max(dt_pagamento) OVER invoice AS dt_pagamento_ult_fatura
    FROM payments
    WHERE dt_pagamento BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
    WINDOW invoice AS (PARTITION BY id_fatura)
)
SELECT DISTINCT i.id_fatura, i.id_conta, dt_vencimento AS dt_vencimento_fatura, vl_fatura AS vlr_fatura,
       vlr_pago, dt_pagamento_ult_fatura
FROM invoices i
LEFT JOIN paid p ON p.id_fatura = i.id_fatura AND p.id_conta IS NOT DISTINCT FROM i.id_conta
WHERE dt_vencimento BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'

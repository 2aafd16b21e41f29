WITH paid AS (
    SELECT DISTINCT id_fatura, id_conta, date_trunc('month', dt_pagamento) AS paid_month,
           coalesce(sum(vl_pagamento) OVER invoice, 0)::DECIMAL(28, 2) AS vlr_pago,
           max(dt_pagamento) OVER invoice AS dt_pagamento_ult_fatura
    FROM payments
    WINDOW invoice AS (PARTITION BY id_fatura, date_trunc('month', dt_pagamento))
)
SELECT DISTINCT concat(year(dt_vencimento), month(dt_vencimento)) AS year_month, i.id_fatura, i.id_conta,
       dt_vencimento AS dt_vencimento_fatura, vl_fatura AS vlr_fatura, vlr_pago, dt_pagamento_ult_fatura
FROM invoices i
LEFT JOIN paid p ON p.id_fatura = i.id_fatura AND p.id_conta IS NOT DISTINCT FROM i.id_conta
                AND paid_month = date_trunc('month', dt_vencimento)
WHERE dt_vencimento IS NOT NULL

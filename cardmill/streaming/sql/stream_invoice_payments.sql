SELECT id_fatura, count(*) AS payments, coalesce(sum(vl_pagamento), 0)::DECIMAL(28, 2) AS vlr_pago,
       max(dt_pagamento) AS dt_pagamento_ult_fatura, vl_fatura AS vlr_fatura, vlr_pago >= vl_fatura AS settled
FROM payments LEFT JOIN (SELECT DISTINCT id_fatura, vl_fatura FROM invoices) USING (id_fatura)
WHERE id_fatura IS NOT NULL
GROUP BY id_fatura, vl_fatura

WITH latest AS (
    FROM invoices
    WHERE id_conta IS NOT NULL AND dt_vencimento <= '2023-06-25'
    QUALIFY row_number() OVER (PARTITION BY id_conta ORDER BY dt_vencimento DESC, id_fatura DESC) = 1
), paid AS (
    SELECT id_fatura, coalesce(sum(vl_pagamento), 0)::DECIMAL(28, 2) AS vlr_pago,
           max(dt_pagamento) AS dt_pagamento_ult_fatura
    FROM payments
    WHERE dt_pagamento <= '2023-06-15'
    GROUP BY id_fatura
)
SELECT id_conta, id_fatura, dt_vencimento AS dt_vencimento_fatura, vl_fatura AS vlr_fatura, vlr_pago,
       dt_pagamento_ult_fatura
FROM latest LEFT JOIN paid USING (id_fatura)

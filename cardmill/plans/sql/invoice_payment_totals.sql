SELECT DISTINCT id_fatura, id_conta,
       CASE WHEN id_fatura IS NOT NULL THEN coalesce(sum(vl_pagamento) OVER invoice, 0)::DECIMAL(28, 2) END
           AS vlr_pago,
       CASE WHEN id_fatura IS NOT NULL THEN max(dt_pagamento) OVER invoice END AS dt_pagamento_ult_fatura
FROM payments
WINDOW invoice AS (PARTITION BY id_fatura)

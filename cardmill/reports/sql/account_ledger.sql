WITH entries AS (
    SELECT 'purchase' AS entry_type, id_venda AS entry_id, id_conta, dt_venda AS entry_time, vl_venda AS amount
    FROM purchases
    WHERE fl_status = 'A'
    UNION
    SELECT 'payment', id_pagamento_fatura, id_conta, dt_pagamento::TIMESTAMP, -vl_pagamento FROM payments
)
SELECT *, (sum(amount) OVER (PARTITION BY id_conta ORDER BY entry_time, entry_type = 'purchase', entry_id))
              ::DECIMAL(28, 2) AS balance
FROM entries
WHERE id_conta IS NOT NULL AND entry_time IS NOT NULL AND amount IS NOT NULL

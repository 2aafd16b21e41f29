-- The invoices that the late-payment model scores, with their true outcome.
SELECT id_fatura, id_conta,
       (vl_fatura > (SELECT coalesce(sum(vl_pagamento), 0) FROM payments p
                     WHERE p.id_fatura = i.id_fatura AND dt_pagamento <= dt_vencimento))::INT AS late
FROM (SELECT DISTINCT * FROM invoices) i
WHERE id_conta IS NOT NULL AND vl_fatura > 0 AND dt_vencimento BETWEEN '2023-05-01' AND '2023-05-31'

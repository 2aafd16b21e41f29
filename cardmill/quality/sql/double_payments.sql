SELECT id_fatura, id_conta, dt_pagamento, vl_pagamento, count(*) AS payments,
       min(id_pagamento_fatura) AS first_payment, (sum(vl_pagamento) - vl_pagamento)::DECIMAL(28, 2) AS excess
FROM payments
WHERE id_fatura IS NOT NULL AND dt_pagamento IS NOT NULL AND vl_pagamento > 0
GROUP BY id_fatura, id_conta, dt_pagamento, vl_pagamento
HAVING count(*) > 1

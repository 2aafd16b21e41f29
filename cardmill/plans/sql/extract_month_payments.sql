SELECT id_fatura, id_conta, dt_pagamento AS dt_pagamento_ult_fatura, vl_pagamento AS vlr_pago
FROM payments
WHERE dt_pagamento BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'

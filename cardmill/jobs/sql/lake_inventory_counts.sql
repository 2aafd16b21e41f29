-- The inventory without the sizes, which depend on how the files are encoded.
SELECT 't_cliente_gold' AS dataset, 'present' AS status, count(*) AS row_count FROM customer_master
UNION ALL SELECT 't_cliente_cadastro', 'present', count(*) FROM registrations
UNION ALL SELECT 't_telefone', 'present', count(*) FROM phones
UNION ALL SELECT 't_vd_lojas', 'unexpected', count(*)
          FROM (SELECT unnest(lojas) AS s FROM cities) WHERE s.importar_venda = 'S'
UNION ALL SELECT unnest(['t_anuidade_produto', 't_cliente', 't_conta', 't_fat_limite', 't_fatura',
                         't_pagamento_fatura', 't_parcelamento_fatura', 't_seguros', 't_venda']), 'missing', NULL

WITH holders AS (
    SELECT answer.vl_resposta AS cpf, id_produto
    FROM (SELECT id_produto, ds_status, unnest(respostas) AS answer FROM enrolments)
    WHERE id_produto BETWEEN 1 AND 5
      AND ds_status IN ('ATIVA', 'PENDENTE_CONFIRMACAO_PROVEDOR', 'INCONSISTENTE')
      AND answer.ds_codigo = 'contratante.dadosPessoais.cpf'
)
SELECT 't_seguros' AS dataset, count(*) AS row_count FROM holders
UNION ALL SELECT 't_anuidade_produto', count(*) FROM fee_products
UNION ALL SELECT 't_conta', count(*) FROM accounts
UNION ALL SELECT 't_cliente', count(*) FROM registrations
UNION ALL SELECT 't_cliente_cadastro', count(*) FROM registrations
UNION ALL SELECT 't_fat_limite', count(*) FROM credit_limits
UNION ALL SELECT 't_cliente_gold', count(*) FROM customer_master
UNION ALL SELECT 't_telefone', count(*) FROM phones
UNION ALL SELECT 't_fatura', count(*) FROM invoices WHERE date_trunc('month', dt_vencimento) = '2023-06-01'
UNION ALL SELECT 't_pagamento_fatura', count(*) FROM payments WHERE date_trunc('month', dt_pagamento) = '2023-06-01'
UNION ALL SELECT 't_parcelamento_fatura', count(*) FROM instalment_plans WHERE fl_status = 'A'
UNION ALL SELECT 't_gecidade', count(*) FROM cities WHERE codmunicipio IS NOT NULL
UNION ALL SELECT 't_vd_lojas', count(*) FROM (SELECT unnest(lojas) AS s FROM cities) WHERE s.importar_venda = 'S'
UNION ALL SELECT 't_dependentes', count(*) FROM (SELECT unnest(dependentes) AS d FROM accounts) WHERE d IS NOT NULL
UNION ALL SELECT 't_venda', count(*) FROM (SELECT DISTINCT id_conta FROM purchases WHERE fl_status = 'A')

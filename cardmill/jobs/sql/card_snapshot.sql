WITH holders AS (
    SELECT answer.vl_resposta AS cpf, id_produto
    FROM (SELECT id_produto, ds_status, unnest(respostas) AS answer FROM enrolments)
    WHERE id_produto BETWEEN 1 AND 5
      AND ds_status IN ('ATIVA', 'PENDENTE_CONFIRMACAO_PROVEDOR', 'INCONSISTENTE')
      AND answer.ds_codigo = 'contratante.dadosPessoais.cpf'
), paid AS (
    SELECT DISTINCT id_fatura, id_conta, coalesce(sum(vl_pagamento) OVER invoice, 0)::DECIMAL(28, 2) AS vlr_pago,
           max(dt_pagamento) OVER invoice AS dt_pagamento_ult_fatura
    FROM payments
    WHERE dt_pagamento BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
    WINDOW invoice AS (PARTITION BY id_fatura)
), spans AS (
    SELECT id_conta, min(dt_venda) AS dt_primeira_compra, max(dt_venda) AS dt_ultima_compra
    FROM purchases
    WHERE fl_status = 'A'
    GROUP BY id_conta
), flagged AS (
    SELECT DISTINCT * EXCLUDE (dependentes),
           (EXISTS (FROM instalment_plans n WHERE n.id_conta = a.id_conta AND n.fl_status = 'A'))::INT
               AS fl_possui_parcelamento_fatura,
           (EXISTS (FROM holders h WHERE h.cpf = a.nu_cpf_cnpj))::INT AS fl_possui_seguros,
           (EXISTS (FROM holders h WHERE h.cpf = a.nu_cpf_cnpj AND h.id_produto = 3))::INT AS fl_possui_odonto,
           (EXISTS (FROM holders h WHERE h.cpf = a.nu_cpf_cnpj AND h.id_produto IN (1, 2)))::INT
               AS fl_possui_fatura_garantida
    FROM accounts a
), snapshot AS (
    SELECT DISTINCT a.nu_cpf_cnpj AS id_pessoa, ds_status_cartao AS tx_status_cartao,
           ds_motivo_bloqueio_cartao AS tx_motivo_bloqueio,
           coalesce(vl_devedor_contabil, 0)::DOUBLE AS vlr_limite_utilizado,
           coalesce(l.vl_limite::DOUBLE, a.vl_limite::DOUBLE) AS vlr_absoluto_limite,
           fl_possui_seguros, fl_possui_odonto, fl_possui_parcelamento_fatura, fl_possui_fatura_garantida,
           dt_ultima_compra, dt_primeira_compra,
           try_cast(regexp_extract(left(r.dt_cadastro, 10), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS dt_cadastro,
           nu_dias_atraso AS qtd_dias_atraso, nm_origem_comercial AS tx_loja_origem,
           vl_fatura::DOUBLE AS vlr_fatura, vlr_pago::DOUBLE AS vlr_pago, ds_status_conta AS tx_status_conta,
           a.id_produto, nm_produto AS tx_descricao_produto, a.id_conta, dt_vencimento AS dt_vencimento_fatura,
           if(fl_envia_sms = 'S', 1, 0) AS fl_servico_sms, if(fl_ativa = 'S', 1, 0) AS fl_fatura_ativa_mes,
           dt_pagamento_ult_fatura, coalesce(disponivel_rotativo, 0)::DOUBLE AS vlr_limite_disponivel,
           a.vl_limite, vl_fatura_ativa, vl_faturamento_minimo
    FROM (SELECT DISTINCT * FROM invoices) i
    JOIN flagged a ON a.id_conta = i.id_conta
    JOIN (SELECT DISTINCT * FROM fee_products) f ON f.id_produto IS NOT DISTINCT FROM a.id_produto
    LEFT JOIN paid p ON p.id_fatura = i.id_fatura AND p.id_conta = i.id_conta
    LEFT JOIN (SELECT DISTINCT * FROM registrations) r ON r.id_conta = a.id_conta
    LEFT JOIN spans s ON s.id_conta = a.id_conta
    LEFT JOIN (SELECT DISTINCT * FROM credit_limits) l ON l.id_conta = a.id_conta
    WHERE dt_vencimento BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
)
SELECT * EXCLUDE (vl_limite, vl_fatura_ativa, vl_faturamento_minimo) FROM snapshot

WITH holders AS (
    SELECT answer.vl_resposta AS cpf, id_produto
    FROM (SELECT id_produto, ds_status, unnest(respostas) AS answer FROM enrolments)
    WHERE id_produto BETWEEN 1 AND 5
      AND ds_status IN ('ATIVA', 'PENDENTE_CONFIRMACAO_PROVEDOR', 'INCONSISTENTE')
      AND answer.ds_codigo = 'contratante.dadosPessoais.cpf'
)
SELECT DISTINCT id_conta,
       (EXISTS (FROM instalment_plans n WHERE n.id_conta = a.id_conta AND n.fl_status = 'A'))::INT
           AS fl_possui_parcelamento_fatura,
       (EXISTS (FROM holders h WHERE h.cpf = a.nu_cpf_cnpj))::INT AS fl_possui_seguros,
       (EXISTS (FROM holders h WHERE h.cpf = a.nu_cpf_cnpj AND h.id_produto = 3))::INT AS fl_possui_odonto,
       (EXISTS (FROM holders h WHERE h.cpf = a.nu_cpf_cnpj AND h.id_produto IN (1, 2)))::INT
           AS fl_possui_fatura_garantida
FROM accounts a

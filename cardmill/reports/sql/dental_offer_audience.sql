WITH holders AS (
    SELECT answer.vl_resposta AS cpf, id_produto
    FROM (SELECT id_produto, ds_status, unnest(respostas) AS answer FROM enrolments)
    WHERE id_produto BETWEEN 1 AND 5
      AND ds_status IN ('ATIVA', 'PENDENTE_CONFIRMACAO_PROVEDOR', 'INCONSISTENTE')
      AND answer.ds_codigo = 'contratante.dadosPessoais.cpf'
)
SELECT DISTINCT id_conta, nu_cpf_cnpj AS id_pessoa,
       (SELECT max(telefone_celular) FROM phones p
        WHERE p.id_conta = a.id_conta AND regexp_full_match(telefone_celular, '[1-9]\d{10}')) AS fone_celular,
       (SELECT max(dt_venda) FROM purchases p
        WHERE p.id_conta = a.id_conta AND fl_status = 'A'
          AND dt_venda::DATE BETWEEN '2023-03-18' AND '2023-06-15') AS dt_ultima_compra
FROM accounts a
WHERE ds_status_cartao = 'ATIVO' AND nu_dias_atraso = 0 AND nu_cpf_cnpj IS NOT NULL
  AND NOT EXISTS (FROM holders h WHERE h.cpf = a.nu_cpf_cnpj AND h.id_produto = 3)
  AND fone_celular IS NOT NULL AND dt_ultima_compra IS NOT NULL

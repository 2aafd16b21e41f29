SELECT answer.vl_resposta AS cpf, id_produto
FROM (SELECT id_produto, ds_status, unnest(respostas) AS answer FROM enrolments)
WHERE id_produto BETWEEN 1 AND 5
  AND ds_status IN ('ATIVA', 'PENDENTE_CONFIRMACAO_PROVEDOR', 'INCONSISTENTE')
  AND answer.ds_codigo = 'contratante.dadosPessoais.cpf'

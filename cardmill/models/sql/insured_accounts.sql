-- The accounts that the insurance model scores, with their true outcome.
WITH holders AS (
    SELECT answer.vl_resposta AS cpf
    FROM (SELECT id_produto, ds_status, unnest(respostas) AS answer FROM enrolments)
    WHERE id_produto BETWEEN 1 AND 5
      AND ds_status IN ('ATIVA', 'PENDENTE_CONFIRMACAO_PROVEDOR', 'INCONSISTENTE')
      AND answer.ds_codigo = 'contratante.dadosPessoais.cpf'
)
SELECT DISTINCT id_conta, (EXISTS (FROM holders WHERE cpf = nu_cpf_cnpj))::INT AS insured FROM accounts

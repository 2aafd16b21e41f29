WITH holders AS (
    SELECT answer.vl_resposta AS cpf, id_produto
    FROM (SELECT id_produto, ds_status, unnest(respostas) AS answer FROM enrolments)
    WHERE id_produto BETWEEN 1 AND 5
      AND ds_status IN ('ATIVA', 'PENDENTE_CONFIRMACAO_PROVEDOR', 'INCONSISTENTE')
      AND answer.ds_codigo = 'contratante.dadosPessoais.cpf'
), flagged AS (
    SELECT DISTINCT id_conta, id_produto, nm_origem_comercial AS store,
           EXISTS (FROM holders h WHERE h.cpf = a.nu_cpf_cnpj) AS is_insured,
           EXISTS (FROM holders h WHERE h.cpf = a.nu_cpf_cnpj AND h.id_produto = 3) AS has_dental
    FROM accounts a
), levels AS (
    SELECT 'product_store' AS group_level, id_produto, store AS tx_loja_origem, is_insured, has_dental FROM flagged
    UNION ALL SELECT 'product', id_produto, NULL, is_insured, has_dental FROM flagged
    UNION ALL SELECT 'store', NULL, store, is_insured, has_dental FROM flagged
    UNION ALL SELECT 'all', NULL, NULL, is_insured, has_dental FROM flagged
)
SELECT group_level, id_produto, tx_loja_origem, count(*) AS accounts, count(*) FILTER (is_insured) AS insured,
       count(*) FILTER (has_dental) AS dental, insured / count(*) AS insured_share
FROM levels
GROUP BY group_level, id_produto, tx_loja_origem

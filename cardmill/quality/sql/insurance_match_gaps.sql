WITH holders AS (
    SELECT answer.vl_resposta AS cpf, id_produto
    FROM (SELECT id_produto, ds_status, unnest(respostas) AS answer FROM enrolments)
    WHERE id_produto BETWEEN 1 AND 5
      AND ds_status IN ('ATIVA', 'PENDENTE_CONFIRMACAO_PROVEDOR', 'INCONSISTENTE')
      AND answer.ds_codigo = 'contratante.dadosPessoais.cpf'
), unmatched AS (
    SELECT DISTINCT cpf FROM holders WHERE cpf IS NOT NULL EXCEPT SELECT nu_cpf_cnpj FROM accounts
)
SELECT cpf, if(count(id_conta) > 0, 'formatting', 'unknown') AS cause,
       count(DISTINCT id_conta) AS candidate_accounts, min(id_conta) AS first_candidate
FROM unmatched
LEFT JOIN accounts ON nullif(ltrim(regexp_replace(cpf, '\D', '', 'g'), '0'), '')
                    = ltrim(regexp_replace(nu_cpf_cnpj, '\D', '', 'g'), '0')
GROUP BY cpf

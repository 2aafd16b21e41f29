WITH answers AS (
    SELECT id_adesao, unnest(respostas, recursive := true) FROM enrolments
), live AS (
    SELECT id_adesao, id_produto,
           max(upper(trim(vl_resposta, ' '))) FILTER (ds_codigo = 'venda.canal') AS channel,
           max(try_cast(replace(regexp_extract(vl_resposta, '^ *(\d+([.,]\d\d?)?) *$', 1), ',', '.') AS DECIMAL(18, 2)))
               FILTER (ds_codigo = 'plano.valorPremio') AS premium
    FROM (SELECT DISTINCT * FROM enrolments) LEFT JOIN answers USING (id_adesao)
    WHERE id_produto BETWEEN 1 AND 5 AND ds_status IN ('ATIVA', 'PENDENTE_CONFIRMACAO_PROVEDOR', 'INCONSISTENTE')
    GROUP BY id_adesao, id_produto
)
SELECT id_produto, channel, count(*) AS enrolments, count(*) - count(premium) AS unpriced,
       coalesce(sum(premium), 0)::DECIMAL(28, 2) AS premiums
FROM live
GROUP BY ALL

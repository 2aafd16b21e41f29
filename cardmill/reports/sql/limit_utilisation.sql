WITH usage AS (
    SELECT id_produto, coalesce(max(l.vl_limite), max(a.vl_limite)) AS granted,
           coalesce(max(vl_devedor_contabil), 0) AS used
    FROM accounts a LEFT JOIN credit_limits l USING (id_conta)
    GROUP BY id_conta, id_produto
)
SELECT id_produto, count(*) AS accounts, count(*) FILTER (used > granted) AS over_limit,
       sum(used)::DOUBLE / sum(granted)::DOUBLE AS utilisation,
       median(used::DOUBLE / granted::DOUBLE) AS median_utilisation
FROM usage
WHERE granted > 0
GROUP BY id_produto

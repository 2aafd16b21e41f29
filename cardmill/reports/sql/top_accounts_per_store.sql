WITH spending AS (
    SELECT cod_loja, date_trunc('month', dt_venda)::DATE AS purchase_month, id_conta,
           coalesce(sum(vl_venda), 0)::DECIMAL(28, 2) AS spent
    FROM (SELECT DISTINCT * FROM purchases)
    WHERE fl_status = 'A' AND id_conta IS NOT NULL AND cod_loja IS NOT NULL AND dt_venda IS NOT NULL
    GROUP BY ALL
)
SELECT cod_loja, purchase_month,
       (row_number() OVER (PARTITION BY cod_loja, purchase_month ORDER BY spent DESC, id_conta))::INT AS place,
       id_conta, spent
FROM spending
QUALIFY place <= 10

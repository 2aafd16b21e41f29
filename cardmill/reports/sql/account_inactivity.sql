WITH latest AS (
    FROM purchases
    WHERE fl_status = 'A' AND dt_venda::DATE <= '2023-06-15'
    QUALIFY row_number() OVER (PARTITION BY id_conta ORDER BY dt_venda DESC, id_venda DESC) = 1
)
SELECT DISTINCT id_conta, dt_venda AS dt_ultima_compra, cod_loja,
       (DATE '2023-06-15' - dt_venda::DATE)::INT AS qtd_dias_inativo
FROM accounts LEFT JOIN latest USING (id_conta)

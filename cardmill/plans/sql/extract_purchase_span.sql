SELECT id_conta, max(dt_venda) AS dt_ultima_compra, min(dt_venda) AS dt_primeira_compra
FROM purchases
WHERE fl_status = 'A'
GROUP BY id_conta

SELECT id_conta, min(dt_venda) AS dt_primeira_compra, max(dt_venda) AS dt_ultima_compra,
       count(DISTINCT id_venda) AS purchases
FROM purchases
WHERE fl_status = 'A' AND id_conta IS NOT NULL
GROUP BY id_conta

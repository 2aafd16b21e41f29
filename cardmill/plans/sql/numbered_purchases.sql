SELECT id_venda, id_conta,
       row_number() OVER (ORDER BY id_conta NULLS LAST, dt_venda NULLS LAST, id_venda) - 1 AS id_fila
FROM (SELECT DISTINCT * FROM purchases)

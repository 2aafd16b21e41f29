SELECT cod_loja, dt_venda::DATE AS purchase_day, count(*) AS attempts,
       count(*) FILTER (fl_status = 'A') AS approved,
       coalesce(sum(vl_venda) FILTER (fl_status = 'A'), 0)::DECIMAL(28, 2) AS approved_amount
FROM (SELECT DISTINCT * FROM purchases)
WHERE dt_venda IS NOT NULL
GROUP BY ALL

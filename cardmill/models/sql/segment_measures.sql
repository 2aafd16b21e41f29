-- The accounts that are segmented, with the measures by which they are.
SELECT id_conta, (DATE '2023-06-15' - max(dt_venda)::DATE)::INT AS recency_days, count(*) AS purchases,
       sum(vl_venda)::DECIMAL(28, 2) AS spent
FROM (SELECT DISTINCT * FROM purchases)
WHERE fl_status = 'A' AND id_conta IS NOT NULL AND vl_venda > 0 AND dt_venda::DATE <= '2023-06-15'
GROUP BY id_conta

WITH activity AS (
    SELECT id_conta, (DATE '2023-06-15' - max(dt_venda)::DATE)::INT AS recency_days, count(*) AS purchases,
           coalesce(sum(vl_venda), 0)::DECIMAL(28, 2) AS spent
    FROM (SELECT DISTINCT * FROM purchases)
    WHERE fl_status = 'A' AND id_conta IS NOT NULL AND dt_venda::DATE <= '2023-06-15'
    GROUP BY id_conta
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score
FROM activity

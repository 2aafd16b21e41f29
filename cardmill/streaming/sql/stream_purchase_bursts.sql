WITH gaps AS (
    SELECT *, dt_venda > lag(dt_venda) OVER (PARTITION BY id_conta ORDER BY dt_venda) + INTERVAL 10 MINUTES
                  AS after_gap
    FROM (SELECT DISTINCT * FROM purchases)
    WHERE id_conta IS NOT NULL AND dt_venda IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id_conta ORDER BY dt_venda) AS run FROM gaps
)
SELECT id_conta, min(dt_venda) AS burst_start, max(dt_venda) AS burst_end, count(*) AS attempts,
       count(*) FILTER (fl_status = 'A') AS approved
FROM runs
GROUP BY id_conta, run
HAVING count(*) >= 3

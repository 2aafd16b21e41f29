-- The accounts that the inactivity model scores, with their true outcome.
SELECT id_conta, (NOT bool_or(dt_venda::DATE BETWEEN '2023-04-16' AND '2023-06-14'))::INT AS inactive
FROM purchases
WHERE fl_status = 'A' AND id_conta IS NOT NULL
GROUP BY id_conta
HAVING min(dt_venda) < '2023-04-16'

WITH overdue AS (
    SELECT id_conta, (DATE '2023-06-15' - dt_vencimento)::INT AS age,
           coalesce(vl_fatura, 0) - (SELECT coalesce(sum(vl_pagamento), 0) FROM payments p
                                     WHERE p.id_fatura = i.id_fatura AND dt_pagamento <= '2023-06-15') AS owed
    FROM (SELECT DISTINCT * FROM invoices) i
    WHERE id_conta IS NOT NULL AND dt_vencimento < '2023-06-15'
)
SELECT id_conta, count(*) AS open_invoices, max(age) AS max_days,
       coalesce(sum(owed) FILTER (age <= 30), 0)::DECIMAL(28, 2) AS open_1_30,
       coalesce(sum(owed) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(28, 2) AS open_31_60,
       coalesce(sum(owed) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(28, 2) AS open_61_90,
       coalesce(sum(owed) FILTER (age > 90), 0)::DECIMAL(28, 2) AS open_over_90
FROM overdue
WHERE owed > 0
GROUP BY id_conta

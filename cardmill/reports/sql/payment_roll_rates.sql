WITH settled AS (
    SELECT *, (SELECT coalesce(sum(vl_pagamento), 0) FROM payments p
               WHERE p.id_fatura = i.id_fatura AND dt_pagamento <= dt_vencimento) AS paid
    FROM (SELECT DISTINCT * FROM invoices) i
    WHERE id_conta IS NOT NULL AND vl_fatura > 0 AND dt_vencimento < '2023-06-15'
), states AS (
    SELECT id_conta, date_trunc('month', dt_vencimento)::DATE AS due_month,
           CASE WHEN sum(paid) >= sum(vl_fatura) THEN 'paid' WHEN sum(paid) > 0 THEN 'short' ELSE 'unpaid' END
               AS state
    FROM settled
    GROUP BY id_conta, due_month
), moves AS (
    SELECT s.due_month, s.state AS from_state, coalesce(n.state, 'none') AS to_state, count(*) AS accounts
    FROM states s
    LEFT JOIN states n ON n.id_conta = s.id_conta AND n.due_month = s.due_month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, accounts / sum(accounts) OVER (PARTITION BY due_month, from_state) AS roll_rate FROM moves

WITH states AS (
    SELECT id_conta, date_trunc('month', dt_vencimento) AS due_month,
           coalesce(sum(vl_fatura), 0)::DECIMAL(28, 2) AS billed, max(if(fl_envia_sms = 'S', 1, 0)) AS sms
    FROM (SELECT DISTINCT * FROM invoices)
    WHERE id_conta IS NOT NULL
    GROUP BY ALL
)
SELECT id_conta,
       CASE WHEN may.sms IS NULL THEN 'insert' WHEN june.sms IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       may.billed AS old_billed, june.billed AS new_billed, may.sms AS old_sms, june.sms AS new_sms
FROM (FROM states WHERE due_month = '2023-05-01') may
FULL JOIN (FROM states WHERE due_month = '2023-06-01') june USING (id_conta)
WHERE may.billed IS DISTINCT FROM june.billed OR may.sms IS DISTINCT FROM june.sms

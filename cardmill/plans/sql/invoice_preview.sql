WITH numbered AS (
    SELECT row_number() OVER (ORDER BY dt_vencimento NULLS LAST, vl_fatura DESC NULLS LAST, id_fatura) - 1
               AS row_position,
           count(*) OVER () // 2 AS low, *
    FROM (SELECT DISTINCT * FROM invoices)
)
SELECT row_position, id_fatura, id_conta, dt_vencimento, vl_fatura
FROM numbered
WHERE row_position < 5 OR (row_position > low AND row_position < low + 13)

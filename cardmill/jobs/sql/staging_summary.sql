SELECT dt_vencimento_fatura, id_produto, count(*) AS row_count, count(DISTINCT id_conta) AS accounts,
       count(*) - count(vlr_pago) AS unpaid_rows
FROM ({{card_snapshot}})
GROUP BY dt_vencimento_fatura, id_produto

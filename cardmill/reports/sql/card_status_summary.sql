SELECT upper(trim(ds_status_cartao, ' ')) AS tx_status_cartao, ds_motivo_bloqueio_cartao AS tx_motivo_bloqueio,
       count(*) AS accounts, count(*) FILTER (nu_dias_atraso > 0) AS accounts_in_arrears,
       coalesce(sum(vl_fatura_ativa), 0)::DECIMAL(28, 2) AS open_amount
FROM (SELECT DISTINCT * FROM accounts)
GROUP BY ALL

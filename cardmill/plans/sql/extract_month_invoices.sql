SELECT id_fatura, id_conta, dt_vencimento AS dt_vencimento_fatura, fl_ativa,
       fl_envia_sms AS fl_servico_sms, vl_fatura AS vlr_fatura
FROM invoices
WHERE dt_vencimento BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'

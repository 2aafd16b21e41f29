SELECT a.id_conta, min(dt_venda) AS dt_primeira_compra, max(dt_venda) AS dt_ultima_compra
FROM accounts a LEFT JOIN purchases p ON p.id_conta = a.id_conta AND p.fl_status = 'A'
WHERE a.nu_cpf_cnpj = '00900800000100'
GROUP BY a.id_conta

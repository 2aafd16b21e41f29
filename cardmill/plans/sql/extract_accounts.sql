SELECT id_conta, nu_cpf_cnpj, ds_status_conta AS tx_status_conta, ds_status_cartao AS tx_status_cartao,
       ds_motivo_bloqueio_cartao AS tx_motivo_bloqueio, id_produto, nm_produto AS tx_descricao_produto,
       nu_dias_atraso AS qtd_dias_atraso, vl_limite AS vl_absoluto_limite, vl_fatura_ativa,
       vl_renda_titular AS renda, nu_cnpj_origem_comercial AS cnpj, nm_origem_comercial AS tx_loja_origem
FROM accounts

SELECT NULL::BIGINT AS id_pessoa_fila, 'CARD' AS edi_source, nm_cliente AS nomerazao, nm_cliente AS fantasia,
       ds_email AS email, 'CLIENTE' AS palavrachave, 'BRASIL' AS pais, cd_uf AS uf, nm_bairro AS bairro,
       nm_logradouro AS logradouro, nu_cep AS cep, nu_endereco AS nrologradouro, nu_cpf_cnpj AS cpf_cnpj,
       NULL::BIGINT AS digcgccpf, dt_nascimento AS dtanascfund, 'CARD' AS origem, 'SPARK' AS usuinclusao,
       fl_sexo AS sexo, nm_cidade AS cidade, fl_tipo_pessoa AS fisicajuridica, nu_rg AS inscricaorg, id_conta,
       'I' AS tipo_integracao, 'F' AS status_integracao
FROM customer_master

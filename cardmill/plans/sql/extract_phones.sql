SELECT id_conta, telefone_celular AS fone_celular FROM phones

SELECT dt_cadastro AS dtainclusao, id_conta FROM registrations

WITH numbered AS (
    SELECT row_number() OVER (ORDER BY id_conta NULLS LAST, telefone_celular DESC NULLS LAST) - 1 AS row_position,
           id_conta, telefone_celular AS fone_celular
    FROM phones
)
SELECT *, row_number() OVER (PARTITION BY id_conta ORDER BY row_position) AS phone_rank FROM numbered

WITH top_phones AS (
    SELECT id_conta, list(telefone_celular ORDER BY telefone_celular DESC NULLS LAST) AS ranked
    FROM phones
    WHERE id_conta IS NOT NULL
    GROUP BY id_conta
)
SELECT id_conta, ranked[1] AS fone_celular_1, ranked[2] AS fone_celular_2,
       if(length(ranked[1]) >= 11, left(ranked[1], 2), '') AS foneddd1,
       if(length(ranked[1]) >= 11, substr(ranked[1], 3), '') AS fonenro1,
       if(length(ranked[2]) >= 11, left(ranked[2], 2), '') AS foneddd2,
       if(length(ranked[2]) >= 11, substr(ranked[2], 3), '') AS fonenro2
FROM top_phones

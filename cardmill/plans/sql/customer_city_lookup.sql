WITH addresses AS (
    SELECT DISTINCT id_conta, nu_cep,
           try_cast(regexp_extract(replace(nu_cep, '-', ''), '^\d{1,8}$') AS INT) AS number
    FROM customer_master
)
SELECT id_conta, nu_cep, min(seqcidade) AS seqcidade, first(cidade ORDER BY seqcidade) AS cidade,
       count(seqcidade) AS matches
FROM addresses
LEFT JOIN (FROM cities WHERE codmunicipio IS NOT NULL) ON number BETWEEN cepinicial AND cepfinal
GROUP BY id_conta, nu_cep

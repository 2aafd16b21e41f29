WITH addresses AS (
    SELECT DISTINCT id_conta, nu_cep, nm_cidade,
           nullif(regexp_replace(lower(trim(nm_cidade, ' ')), ' +', ' ', 'g'), '') AS typed,
           try_cast(regexp_extract(replace(nu_cep, '-', ''), '^\d{1,8}$') AS INT) AS number
    FROM customer_master
)
SELECT id_conta, nu_cep, nm_cidade, min(seqcidade) AS seqcidade, first(cidade ORDER BY seqcidade) AS cidade,
       if(typed IS NULL, 'missing', 'different') AS cause
FROM addresses
JOIN cities ON codmunicipio IS NOT NULL AND number BETWEEN cepinicial AND cepfinal
GROUP BY id_conta, nu_cep, nm_cidade, typed
HAVING count(*) FILTER (strip_accents(typed) = strip_accents(regexp_replace(lower(trim(cidade, ' ')), ' +', ' ', 'g'))) = 0

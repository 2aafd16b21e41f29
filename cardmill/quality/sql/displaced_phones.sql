WITH ranked AS (
    SELECT id_conta, telefone_celular,
           row_number() OVER (PARTITION BY id_conta ORDER BY telefone_celular DESC NULLS LAST) AS place,
           regexp_replace(telefone_celular, '[^0-9]', '', 'g') AS digits,
           regexp_full_match(digits, '(55)?[1-9][0-9]{10}') AS usable
    FROM phones
    WHERE id_conta IS NOT NULL
)
SELECT id_conta, max(telefone_celular) FILTER (place = 1) AS fone_celular_1,
       max(telefone_celular) FILTER (place = 2) AS fone_celular_2, max(right(digits, 11)) FILTER (usable) AS dialable
FROM ranked
GROUP BY id_conta
HAVING dialable IS NOT NULL AND count(*) FILTER (place <= 2 AND usable) = 0

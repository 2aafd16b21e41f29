WITH days AS (
    SELECT id_conta, try_cast(regexp_extract(left(dt_cadastro, 10), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS dtainclusao,
           min(dt_carga) AS loaded
    FROM registrations
    GROUP BY ALL
)
SELECT dtainclusao,
       CASE WHEN loaded >= dtainclusao + 2 + TIME '12:35:00' THEN 'late'
            WHEN NOT EXISTS (FROM customer_master m WHERE m.id_conta = d.id_conta) THEN 'no_master'
            WHEN NOT EXISTS (FROM phones p WHERE p.id_conta = d.id_conta) THEN 'no_phone'
            ELSE 'eligible' END AS outcome,
       count(*) AS accounts
FROM days d
WHERE id_conta IS NOT NULL AND dtainclusao IS NOT NULL
GROUP BY dtainclusao, outcome

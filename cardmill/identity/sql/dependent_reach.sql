WITH RECURSIVE links AS (
    SELECT DISTINCT nu_cpf_cnpj AS holder, person.nu_cpf AS dependent
    FROM (SELECT nu_cpf_cnpj, unnest(dependentes) AS person FROM accounts)
    WHERE person.fl_status = 'A' AND holder <> '' AND dependent <> '' AND holder <> dependent
), ways (origin, reached, steps) USING KEY (origin, reached) AS (
    SELECT holder, dependent, 1 FROM links
    UNION ALL
    SELECT origin, dependent, steps + 1
    FROM ways w JOIN links ON holder = reached
    WHERE dependent <> origin
      AND NOT EXISTS (FROM recurring.ways known WHERE known.origin = w.origin AND known.reached = dependent)
)
SELECT origin AS id_pessoa, count(*) FILTER (steps = 1) AS direct_persons, count(*) AS reached_persons,
       max(steps) AS max_steps
FROM ways
GROUP BY origin

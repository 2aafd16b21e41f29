WITH tidy AS (
    SELECT id_conta, ltrim(regexp_replace(nu_cpf_cnpj, '[^0-9]', '', 'g'), '0') AS id_pessoa,
           nullif(trim(nm_cliente, ' '), '') AS name, trim(ds_email, ' ') AS mail,
           try_cast(regexp_extract(trim(dt_nascimento, ' '), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS born,
           nullif(trim(nu_cep, ' '), '') AS cep, nullif(trim(nm_cidade, ' '), '') AS cidade,
           nullif(trim(nm_logradouro, ' '), '') AS logradouro, nullif(trim(nu_endereco, ' '), '') AS nrologradouro,
           (SELECT max(dt_carga) FROM registrations r WHERE r.id_conta = m.id_conta) AS loaded
    FROM customer_master m
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY id_pessoa ORDER BY loaded DESC NULLS LAST, id_conta DESC) AS place
    FROM tidy WHERE id_conta IS NOT NULL AND id_pessoa <> ''
), addresses AS (
    SELECT DISTINCT ON (id_pessoa) id_pessoa, cep, cidade, logradouro, nrologradouro
    FROM ranked WHERE cep IS NOT NULL
    ORDER BY place, cep DESC, cidade DESC NULLS LAST, logradouro DESC NULLS LAST, nrologradouro DESC NULLS LAST
), persons AS (
    SELECT id_pessoa, count(DISTINCT id_conta) AS accounts,
           first(name ORDER BY place, name DESC) FILTER (name IS NOT NULL) AS nomerazao,
           first(mail ORDER BY place, mail DESC) FILTER (mail LIKE '%@%') AS email,
           first(born ORDER BY place, born DESC) FILTER (born <> '1900-01-01') AS dtanascfund
    FROM ranked GROUP BY id_pessoa
)
FROM persons LEFT JOIN addresses USING (id_pessoa)

WITH RECURSIVE customers AS (
    SELECT DISTINCT id_conta FROM customer_master WHERE id_conta IS NOT NULL
), identifiers AS (
    SELECT id_conta, 'tax id' AS kind, ltrim(regexp_replace(nu_cpf_cnpj, '\D', '', 'g'), '0') AS identifier
    FROM customer_master WHERE identifier <> ''
    UNION
    SELECT id_conta, 'mail', lower(trim(ds_email, ' ')) FROM customer_master WHERE contains(ds_email, '@')
    UNION
    SELECT id_conta, 'phone', regexp_replace(telefone_celular, '\D', '', 'g') AS number
    FROM phones WHERE length(number) >= 10
), genuine AS (
    FROM identifiers JOIN customers USING (id_conta) QUALIFY count(*) OVER (PARTITION BY kind, identifier) <= 20
), links AS (
    SELECT DISTINCT a.id_conta AS one, b.id_conta AS another FROM genuine a JOIN genuine b USING (kind, identifier)
), connected AS (
    SELECT id_conta, id_conta AS member FROM customers
    UNION
    SELECT id_conta, another FROM connected JOIN links ON one = member
)
SELECT id_conta, min(member) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY id_conta

SELECT 'card_staging' AS target, count(*) AS row_count, count(DISTINCT id_pessoa) AS persons
FROM ({{card_snapshot}})
UNION ALL
SELECT 'customer_queue', count(*), count(DISTINCT cpf_cnpj)
FROM ({{customer_feed_records}})

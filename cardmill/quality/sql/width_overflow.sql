WITH cells AS (
    SELECT id_conta, 'nm_bairro' AS column_name, nm_bairro AS content, 50 AS width FROM customer_master
    UNION SELECT id_conta, 'nm_cidade', nm_cidade, 30 FROM customer_master
    UNION SELECT id_conta, 'nm_logradouro', nm_logradouro, 80 FROM customer_master
)
SELECT id_conta, column_name, length(content)::INT AS full_length, left(content, width) AS kept,
       substr(content, width + 1) AS lost
FROM cells
WHERE length(content) > width

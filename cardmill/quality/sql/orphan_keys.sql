WITH checks (child_table, key_column) AS (
    VALUES ('invoices', 'id_conta'),
           ('payments', 'id_conta'),
           ('purchases', 'id_conta'),
           ('credit_limits', 'id_conta'),
           ('instalment_plans', 'id_conta'),
           ('customer_master', 'id_conta'),
           ('registrations', 'id_conta'),
           ('phones', 'id_conta'),
           ('payments', 'id_fatura'),
           ('accounts', 'id_produto')
), used (child_table, key_column, key, found) AS (
    SELECT 'invoices', 'id_conta', id_conta, id_conta IN (SELECT id_conta FROM accounts) FROM invoices
    UNION ALL
    SELECT 'payments', 'id_conta', id_conta, id_conta IN (SELECT id_conta FROM accounts) FROM payments
    UNION ALL
    SELECT 'purchases', 'id_conta', id_conta, id_conta IN (SELECT id_conta FROM accounts) FROM purchases
    UNION ALL
    SELECT 'credit_limits', 'id_conta', id_conta, id_conta IN (SELECT id_conta FROM accounts) FROM credit_limits
    UNION ALL
    SELECT 'instalment_plans', 'id_conta', id_conta, id_conta IN (SELECT id_conta FROM accounts) FROM instalment_plans
    UNION ALL
    SELECT 'customer_master', 'id_conta', id_conta, id_conta IN (SELECT id_conta FROM accounts) FROM customer_master
    UNION ALL
    SELECT 'registrations', 'id_conta', id_conta, id_conta IN (SELECT id_conta FROM accounts) FROM registrations
    UNION ALL
    SELECT 'phones', 'id_conta', id_conta, id_conta IN (SELECT id_conta FROM accounts) FROM phones
    UNION ALL
    SELECT 'payments', 'id_fatura', id_fatura, id_fatura IN (SELECT id_fatura FROM invoices) FROM payments
    UNION ALL
    SELECT 'accounts', 'id_produto', id_produto, id_produto IN (SELECT id_produto FROM fee_products) FROM accounts
)
SELECT c.child_table, c.key_column, count(u.child_table) AS row_count,
       count(u.child_table) - count(key) AS null_rows,
       count(key) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS orphan_keys
FROM checks c LEFT JOIN used u USING (child_table, key_column)
GROUP BY ALL

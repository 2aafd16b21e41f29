WITH tables AS (
    SELECT unnest(['customer_master', 'registrations', 'credit_limits', 'instalment_plans', 'phones'])
               AS table_name
), per_account (table_name, id_conta, copies, versions) AS (
    SELECT 'customer_master', id_conta, count(*), count(DISTINCT t) FROM customer_master t GROUP BY id_conta
    UNION ALL
    SELECT 'registrations', id_conta, count(*), count(DISTINCT t) FROM registrations t GROUP BY id_conta
    UNION ALL
    SELECT 'credit_limits', id_conta, count(*), count(DISTINCT t) FROM credit_limits t GROUP BY id_conta
    UNION ALL
    SELECT 'instalment_plans', id_conta, count(*), count(DISTINCT t) FROM instalment_plans t GROUP BY id_conta
    UNION ALL
    SELECT 'phones', id_conta, count(*), count(DISTINCT t) FROM phones t GROUP BY id_conta
)
SELECT t.table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(versions), 0)::BIGINT AS distinct_rows, count(id_conta) AS accounts,
       count(*) FILTER (versions > 1) AS conflicting_accounts, coalesce(max(copies), 0) AS max_rows
FROM tables t LEFT JOIN per_account a ON a.table_name = t.table_name AND a.id_conta IS NOT NULL
GROUP BY t.table_name

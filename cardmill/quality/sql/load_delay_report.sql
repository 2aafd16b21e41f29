WITH events AS (
    SELECT 'purchases' AS table_name, dt_venda::DATE AS event_day, dt_carga FROM purchases
    UNION ALL
    SELECT 'payments', dt_pagamento, dt_carga FROM payments
    UNION ALL
    SELECT 'registrations', try_cast(regexp_extract(left(dt_cadastro, 10), '^\d{4}-\d\d?-\d\d?$') AS DATE), dt_carga
    FROM registrations
)
SELECT table_name, greatest(dt_carga::DATE - event_day, 0)::INT AS delay_days, count(*) AS row_count,
       sum(row_count) OVER (PARTITION BY table_name ORDER BY delay_days)
           / sum(row_count) OVER (PARTITION BY table_name) AS covered_share
FROM events
WHERE event_day IS NOT NULL
GROUP BY table_name, delay_days

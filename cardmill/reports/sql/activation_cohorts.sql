WITH registered AS (
    SELECT id_conta, dt_carga,
           try_cast(regexp_extract(left(dt_cadastro, 10), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS dtainclusao
    FROM registrations
), members AS (
    SELECT id_conta, date_trunc('month', min(dtainclusao))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM registered
    WHERE id_conta IS NOT NULL AND dtainclusao IS NOT NULL
    GROUP BY id_conta
)
SELECT cohort_month, date_diff('month', cohort_month, dt_venda::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT id_conta) AS active_accounts, active_accounts / cohort_size AS active_share
FROM members JOIN purchases USING (id_conta)
WHERE fl_status = 'A' AND dt_venda >= cohort_month
GROUP BY cohort_month, months_since, cohort_size

WITH registered AS (
    SELECT id_conta, dt_carga,
           try_cast(regexp_extract(left(dt_cadastro, 10), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS dtainclusao
    FROM registrations
)
SELECT id_conta, dtainclusao, min(dt_venda) AS dt_primeira_compra, count(DISTINCT id_venda) AS purchases
FROM registered JOIN purchases USING (id_conta)
WHERE fl_status = 'A' AND dt_venda::DATE BETWEEN dtainclusao AND dtainclusao + 6
GROUP BY ALL

WITH stores AS (
    SELECT DISTINCT store.cod_loja AS codigo_loja, store.cgc AS cnpj
    FROM (SELECT unnest(lojas) AS store FROM cities)
    WHERE store.importar_venda = 'S'
), approved AS (
    SELECT DISTINCT * FROM purchases WHERE fl_status = 'A'
)
SELECT codigo_loja, cnpj,
       (SELECT count(DISTINCT id_conta) FROM accounts WHERE nu_cnpj_origem_comercial = cnpj) AS accounts_opened,
       (SELECT count(DISTINCT id_conta) FROM accounts WHERE nu_cnpj_origem_comercial = cnpj AND nu_dias_atraso > 0)
           AS accounts_in_arrears,
       (SELECT count(*) FROM approved WHERE cod_loja = codigo_loja) AS purchases,
       (SELECT coalesce(sum(vl_venda), 0)::DECIMAL(28, 2) FROM approved WHERE cod_loja = codigo_loja) AS spent
FROM stores

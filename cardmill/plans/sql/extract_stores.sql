SELECT store.cod_loja AS codigo_loja, store.cgc AS cnpj
FROM (SELECT unnest(lojas) AS store FROM cities)
WHERE store.importar_venda = 'S'

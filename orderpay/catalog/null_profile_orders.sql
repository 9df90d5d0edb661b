-- NULL count per column of the orders table.
SELECT 'id_pedido' AS column_name, count(*) FILTER (WHERE id_pedido IS NULL) AS nulls, count(*) AS total_rows FROM pedidos
UNION ALL
SELECT 'produto' AS column_name, count(*) FILTER (WHERE produto IS NULL) AS nulls, count(*) AS total_rows FROM pedidos
UNION ALL
SELECT 'valor_unitario' AS column_name, count(*) FILTER (WHERE valor_unitario IS NULL) AS nulls, count(*) AS total_rows FROM pedidos
UNION ALL
SELECT 'quantidade' AS column_name, count(*) FILTER (WHERE quantidade IS NULL) AS nulls, count(*) AS total_rows FROM pedidos
UNION ALL
SELECT 'data_criacao' AS column_name, count(*) FILTER (WHERE data_criacao IS NULL) AS nulls, count(*) AS total_rows FROM pedidos
UNION ALL
SELECT 'uf' AS column_name, count(*) FILTER (WHERE uf IS NULL) AS nulls, count(*) AS total_rows FROM pedidos
UNION ALL
SELECT 'id_cliente' AS column_name, count(*) FILTER (WHERE id_cliente IS NULL) AS nulls, count(*) AS total_rows FROM pedidos

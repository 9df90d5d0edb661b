-- The ten customers with the largest total order value.
SELECT id_cliente, CAST(sum(valor_unitario * quantidade) AS DECIMAL(38,2)) AS valor_total
FROM pedidos GROUP BY id_cliente
ORDER BY valor_total DESC NULLS LAST, id_cliente ASC NULLS FIRST
LIMIT 10

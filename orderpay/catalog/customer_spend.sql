-- Total order value per customer over all orders.
SELECT id_cliente, CAST(sum(valor_unitario * quantidade) AS DECIMAL(38,2)) AS valor_total
FROM pedidos GROUP BY id_cliente

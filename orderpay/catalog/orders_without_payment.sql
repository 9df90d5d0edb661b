-- Orders with no payment attempt at all.
SELECT id_pedido, count(*) AS order_rows, min(data_criacao) AS data_criacao
FROM pedidos
WHERE id_pedido IS NOT NULL
  AND id_pedido NOT IN (SELECT id_pedido FROM pagamentos WHERE id_pedido IS NOT NULL)
GROUP BY id_pedido

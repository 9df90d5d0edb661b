WITH items AS (
  SELECT DISTINCT id_pedido, trim(produto) AS product FROM pedidos WHERE id_pedido IS NOT NULL AND trim(produto) != ''
), counts AS (
  SELECT product, count(*) AS orders FROM items GROUP BY product
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both, ca.orders AS orders_a, cb.orders AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT id_pedido) FROM items) / (CAST(ca.orders AS DOUBLE) * cb.orders) AS lift
FROM items a JOIN items b ON a.id_pedido = b.id_pedido AND a.product < b.product
JOIN counts ca ON ca.product = a.product JOIN counts cb ON cb.product = b.product
GROUP BY a.product, b.product, ca.orders, cb.orders

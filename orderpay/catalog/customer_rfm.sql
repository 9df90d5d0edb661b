WITH paid AS (
  SELECT id_pedido, max(data_criacao) AS time, sum(valor_unitario * quantidade) AS value
  FROM (SELECT DISTINCT * FROM pedidos) WHERE id_pedido IN (SELECT id_pedido FROM pagamentos WHERE status) GROUP BY id_pedido
), customers AS (
  SELECT id_cliente, max(time) AS last_order, count(*) AS orders, CAST(sum(value) AS DECIMAL(38,2)) AS spend
  FROM (SELECT DISTINCT id_pedido, id_cliente FROM pedidos WHERE id_cliente IS NOT NULL) JOIN paid USING (id_pedido) GROUP BY id_cliente
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM customers

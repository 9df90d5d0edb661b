-- Customers whose orders were declined without a fraud flag in two or more distinct months (UTC).
WITH owners AS (
SELECT DISTINCT id_pedido, id_cliente FROM pedidos WHERE id_pedido IS NOT NULL AND id_cliente IS NOT NULL
)
SELECT id_cliente,
  count(DISTINCT date_trunc('month', data_processamento AT TIME ZONE 'UTC')) AS months,
  count(DISTINCT p.id_pedido) AS orders,
  min(data_processamento) AS first_declined,
  max(data_processamento) AS last_declined
FROM pagamentos p JOIN owners USING (id_pedido)
WHERE NOT status AND coalesce(NOT avaliacao_fraude.status_fraude, true) AND data_processamento IS NOT NULL
GROUP BY id_cliente
HAVING months >= 2

-- Orders declined and later approved.
WITH d AS (
SELECT id_pedido, min(data_processamento) AS first_declined FROM pagamentos
WHERE id_pedido IS NOT NULL AND status = false AND data_processamento IS NOT NULL
GROUP BY id_pedido
)
SELECT d.id_pedido, d.first_declined, min(p.data_processamento) AS approved_after
FROM d JOIN pagamentos p
  ON p.id_pedido = d.id_pedido AND p.status = true AND p.data_processamento > d.first_declined
GROUP BY d.id_pedido, d.first_declined

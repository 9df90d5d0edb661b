WITH last AS (
  SELECT id_cliente, max(data_criacao) < (SELECT max(data_criacao) FROM pedidos) - INTERVAL 8760 HOUR AS gone
  FROM pedidos WHERE id_cliente IS NOT NULL GROUP BY id_cliente
), erased AS (
  SELECT lower(trim(id_pedido)) AS id FROM pedidos JOIN last USING (id_cliente) WHERE id_pedido IS NOT NULL
  GROUP BY 1 HAVING bool_and(coalesce(gone, false))
)
SELECT p.* FROM pagamentos p WHERE NOT EXISTS (SELECT 1 FROM erased WHERE id = lower(trim(p.id_pedido)))

WITH times AS (
  SELECT id_pedido, min(data_criacao) AS time FROM pedidos WHERE id_pedido IS NOT NULL GROUP BY id_pedido
), owned AS (
  SELECT DISTINCT p.id_pedido, p.id_cliente, t.time FROM pedidos p JOIN times t USING (id_pedido) WHERE id_cliente IS NOT NULL
), lost AS (
  SELECT * FROM owned
  WHERE id_pedido IN (SELECT id_pedido FROM pagamentos WHERE status = false AND coalesce(avaliacao_fraude.status_fraude, false) = false)
    AND id_pedido NOT IN (SELECT id_pedido FROM pagamentos WHERE status AND id_pedido IS NOT NULL)
    AND id_pedido IN (SELECT id_pedido FROM pedidos WHERE data_criacao >= '2025-01-01 00:00:00+00' AND data_criacao < '2026-01-01 00:00:00+00')
), paid AS (
  SELECT * FROM owned WHERE time IS NOT NULL AND id_pedido IN (SELECT id_pedido FROM pagamentos WHERE status)
)
SELECT l.id_pedido, l.id_cliente, l.time AS lost_at,
       arg_min(p.id_pedido, {'time': p.time, 'id': p.id_pedido}) AS recovered_by, min(p.time) AS recovered_at
FROM lost l LEFT JOIN paid p ON p.id_cliente = l.id_cliente AND p.time > l.time
GROUP BY l.id_pedido, l.id_cliente, l.time

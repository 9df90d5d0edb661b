-- Payments matching an order only after trimming white space and lower-casing the id.
WITH ids AS (SELECT DISTINCT id_pedido FROM pedidos WHERE id_pedido IS NOT NULL),
u AS (
SELECT id_pedido, status FROM pagamentos
WHERE id_pedido IS NOT NULL AND id_pedido NOT IN (SELECT id_pedido FROM ids)
)
SELECT u.id_pedido AS payment_id, ids.id_pedido AS order_id, u.status
FROM u JOIN ids
  ON lower(regexp_replace(u.id_pedido, '^\s+|\s+$', '', 'g'))
   = lower(regexp_replace(ids.id_pedido, '^\s+|\s+$', '', 'g'))

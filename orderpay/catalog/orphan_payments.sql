-- Payment attempts whose id matches no order exactly.
SELECT * FROM pagamentos p
WHERE p.id_pedido IS NOT NULL
  AND p.id_pedido NOT IN (SELECT id_pedido FROM pedidos WHERE id_pedido IS NOT NULL)

-- Approved payments whose amount differs from the value of the order they pay.
WITH v AS (
SELECT id_pedido,
       CAST(CASE WHEN count(*) FILTER (WHERE valor_unitario IS NULL OR quantidade IS NULL) = 0
                 THEN sum(valor_unitario * quantidade) END AS DECIMAL(38,2)) AS order_value
FROM (SELECT DISTINCT * FROM pedidos WHERE id_pedido IS NOT NULL) d
GROUP BY id_pedido
)
SELECT p.id_pedido, p.valor_pagamento, v.order_value,
       CAST(v.order_value - p.valor_pagamento AS DECIMAL(38,2)) AS difference
FROM pagamentos p JOIN v ON v.id_pedido = p.id_pedido
WHERE p.status = true AND p.valor_pagamento IS NOT NULL AND v.order_value IS NOT NULL
  AND v.order_value <> p.valor_pagamento

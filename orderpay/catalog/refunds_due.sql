WITH cost AS (
  SELECT id_pedido, CASE WHEN bool_and(valor_unitario IS NOT NULL AND quantidade IS NOT NULL)
                         THEN CAST(sum(valor_unitario * quantidade) AS DECIMAL(38,2)) END AS order_value
  FROM (SELECT DISTINCT * FROM pedidos) WHERE id_pedido IS NOT NULL GROUP BY id_pedido
), paid AS (
  SELECT id_pedido, count(*) AS charges, CAST(sum(valor_pagamento) AS DECIMAL(38,2)) AS charged
  FROM (SELECT DISTINCT * FROM pagamentos) WHERE status AND valor_pagamento IS NOT NULL GROUP BY id_pedido
)
SELECT id_pedido, order_value, charges, charged, CAST(charged - order_value AS DECIMAL(38,2)) AS refund_due
FROM cost JOIN paid USING (id_pedido) WHERE charged > order_value

WITH owned AS (
  SELECT p.*, o.id_cliente
  FROM (SELECT DISTINCT * FROM pagamentos WHERE data_processamento IS NOT NULL) p
  JOIN (SELECT DISTINCT id_pedido, id_cliente FROM pedidos WHERE id_cliente IS NOT NULL) o USING (id_pedido)
)
SELECT id_pedido, id_cliente, data_processamento, valor_pagamento,
       count(*) OVER hour AS attempts_1h, count(*) OVER day AS attempts_24h,
       count(*) FILTER (status = false) OVER day AS declined_24h, count(DISTINCT id_pedido) OVER day AS orders_24h,
       CAST(coalesce(sum(valor_pagamento) OVER day, 0) AS DECIMAL(38,2)) AS amount_24h
FROM owned
WINDOW hour AS (PARTITION BY id_cliente ORDER BY data_processamento RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       day AS (PARTITION BY id_cliente ORDER BY data_processamento RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)

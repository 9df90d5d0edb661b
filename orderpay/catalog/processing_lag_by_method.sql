-- Order-to-processing time in seconds per payment method.
WITH pairs AS (
SELECT DISTINCT id_pedido, data_criacao FROM pedidos
WHERE id_pedido IS NOT NULL AND data_criacao IS NOT NULL
), j AS (
SELECT p.forma_pagamento,
       (epoch_us(p.data_processamento) - epoch_us(pairs.data_criacao))::DOUBLE / 1000000 AS lag
FROM pagamentos p JOIN pairs ON p.id_pedido = pairs.id_pedido
WHERE p.data_processamento IS NOT NULL
)
SELECT forma_pagamento, count(*) AS attempts, avg(lag) AS avg_lag_s, min(lag) AS min_lag_s,
       max(lag) AS max_lag_s, count(*) FILTER (WHERE lag < 0) AS early
FROM j GROUP BY forma_pagamento

-- Attempts processed in a later calendar year (UTC) than their order was created.
WITH pairs AS (
SELECT DISTINCT id_pedido, data_criacao FROM pedidos
WHERE id_pedido IS NOT NULL AND data_criacao IS NOT NULL
)
SELECT pairs.id_pedido, pairs.data_criacao, p.forma_pagamento, p.status, p.data_processamento
FROM pagamentos p JOIN pairs ON p.id_pedido = pairs.id_pedido
WHERE p.data_processamento IS NOT NULL
  AND year(p.data_processamento AT TIME ZONE 'UTC') > year(pairs.data_criacao AT TIME ZONE 'UTC')

-- Pairs of an unflagged decline and the attempts at the next later time on the same order, per method.
WITH attempts AS (
SELECT DISTINCT * FROM pagamentos WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL
), times AS (
SELECT id_pedido, data_processamento,
  lead(data_processamento) OVER (PARTITION BY id_pedido ORDER BY data_processamento) AS next_time
FROM (SELECT DISTINCT id_pedido, data_processamento FROM attempts)
)
SELECT d.forma_pagamento AS declined_method, n.forma_pagamento AS next_method,
  count(*) AS pairs,
  count(n.status) AS decided,
  count(*) FILTER (n.status) AS approved,
  CASE WHEN count(n.status) > 0 THEN count(*) FILTER (n.status) / count(n.status) END AS approval_rate
FROM attempts d
JOIN times t ON d.id_pedido = t.id_pedido AND d.data_processamento = t.data_processamento
JOIN attempts n ON n.id_pedido = t.id_pedido AND n.data_processamento = t.next_time
WHERE NOT d.status AND coalesce(NOT d.avaliacao_fraude.status_fraude, true)
GROUP BY 1, 2

-- Orders with five or more declined card attempts within one UTC clock hour.
SELECT id_pedido, date_trunc('hour', data_processamento) AS hour_start,
       count(*) AS declined_attempts,
       count(*) FILTER (WHERE avaliacao_fraude.status_fraude) AS flagged,
       min(data_processamento) AS first_attempt, max(data_processamento) AS last_attempt
FROM pagamentos
WHERE id_pedido IS NOT NULL AND status = false AND data_processamento IS NOT NULL
  AND translate(upper(trim(forma_pagamento)), 'ÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC') = 'CARTAO_CREDITO'
GROUP BY id_pedido, date_trunc('hour', data_processamento)
HAVING count(*) >= 5

-- The report for the calendar year (UTC) in which the query runs.
SELECT * FROM (
SELECT o.id_pedido, o.uf, p.forma_pagamento, CAST(o.valor_unitario * o.quantidade AS DECIMAL(33,2)) AS valor_total, o.data_criacao
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE p.status = false AND (p.avaliacao_fraude.status_fraude IS NULL OR p.avaliacao_fraude.status_fraude = false)
  AND year(o.data_criacao AT TIME ZONE 'UTC') = year(current_timestamp AT TIME ZONE 'UTC')
) r
ORDER BY uf NULLS FIRST, forma_pagamento NULLS FIRST, data_criacao NULLS FIRST, id_pedido NULLS FIRST, valor_total NULLS FIRST

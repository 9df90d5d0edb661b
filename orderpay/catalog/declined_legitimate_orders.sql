-- The 2025 declined-but-legitimate report, in report order.
SELECT * FROM (
SELECT o.id_pedido, o.uf, p.forma_pagamento, CAST(o.valor_unitario * o.quantidade AS DECIMAL(33,2)) AS valor_total, o.data_criacao
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE p.status = false AND (p.avaliacao_fraude.status_fraude IS NULL OR p.avaliacao_fraude.status_fraude = false)
  AND o.data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND o.data_criacao < TIMESTAMPTZ '2026-01-01 00:00:00+00'
) r
ORDER BY uf NULLS FIRST, forma_pagamento NULLS FIRST, data_criacao NULLS FIRST, id_pedido NULLS FIRST, valor_total NULLS FIRST

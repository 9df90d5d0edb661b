-- The 2025 declined-but-legitimate report per canonical payment method.
WITH r AS (
SELECT o.id_pedido, p.forma_pagamento, CAST(o.valor_unitario * o.quantidade AS DECIMAL(33,2)) AS valor_total
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE p.status = false
  AND (p.avaliacao_fraude.status_fraude IS NULL OR p.avaliacao_fraude.status_fraude = false)
  AND o.data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND o.data_criacao < TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT translate(upper(trim(forma_pagamento)), 'ÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC') AS method_key, count(*) AS report_rows,
       count(DISTINCT id_pedido) AS orders, CAST(sum(valor_total) AS DECIMAL(38,2)) AS valor_total
FROM r GROUP BY 1

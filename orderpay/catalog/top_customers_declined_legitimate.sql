-- The ten customers with the most value in the 2025 report.
WITH r AS (
SELECT o.id_cliente, CAST(o.valor_unitario * o.quantidade AS DECIMAL(33,2)) AS valor_total
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE p.status = false AND (p.avaliacao_fraude.status_fraude IS NULL OR p.avaliacao_fraude.status_fraude = false)
  AND o.data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND o.data_criacao < TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT id_cliente, CAST(sum(valor_total) AS DECIMAL(38,2)) AS valor_total
FROM r GROUP BY id_cliente
ORDER BY valor_total DESC NULLS LAST, id_cliente ASC NULLS FIRST
LIMIT 10

-- 2025 report orders with no approved payment at all.
WITH r AS (
SELECT DISTINCT o.id_pedido FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE p.status = false AND (p.avaliacao_fraude.status_fraude IS NULL OR p.avaliacao_fraude.status_fraude = false) AND o.data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND o.data_criacao < TIMESTAMPTZ '2026-01-01 00:00:00+00'
), c AS (
SELECT p.id_pedido, count(*) AS declined_attempts FROM pagamentos p WHERE p.status = false AND (p.avaliacao_fraude.status_fraude IS NULL OR p.avaliacao_fraude.status_fraude = false) GROUP BY 1
), v AS (
SELECT id_pedido,
       CAST(CASE WHEN count(*) FILTER (WHERE valor_unitario IS NULL OR quantidade IS NULL) = 0
                 THEN sum(valor_unitario * quantidade) END AS DECIMAL(38,2)) AS order_value
FROM (SELECT DISTINCT * FROM pedidos WHERE id_pedido IS NOT NULL) d
GROUP BY id_pedido
)
SELECT r.id_pedido, c.declined_attempts, v.order_value
FROM r JOIN c ON c.id_pedido = r.id_pedido LEFT JOIN v ON v.id_pedido = r.id_pedido
WHERE r.id_pedido NOT IN (SELECT id_pedido FROM pagamentos WHERE status = true AND id_pedido IS NOT NULL)

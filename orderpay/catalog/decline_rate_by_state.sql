-- Share of payment attempts declined, per state of the order.
WITH pairs AS (SELECT DISTINCT id_pedido, uf FROM pedidos WHERE id_pedido IS NOT NULL)
SELECT pairs.uf, count(p.status) AS attempts,
       count(*) FILTER (WHERE p.status = false) AS declined,
       CASE WHEN count(p.status) > 0
            THEN (count(*) FILTER (WHERE p.status = false))::DOUBLE / count(p.status) END AS decline_rate
FROM pairs JOIN pagamentos p ON p.id_pedido = pairs.id_pedido
GROUP BY pairs.uf

-- Attempts by outcome and first/last processing time per payment order id.
SELECT id_pedido, count(*) AS attempts,
       count(*) FILTER (WHERE status = false) AS declined,
       count(*) FILTER (WHERE status = true) AS approved,
       count(*) FILTER (WHERE status IS NULL) AS unknown,
       min(data_processamento) AS first_processed, max(data_processamento) AS last_processed
FROM pagamentos WHERE id_pedido IS NOT NULL GROUP BY id_pedido

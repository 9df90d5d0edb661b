-- Report rows, distinct orders and value per month of order creation, all years.
WITH r AS (
SELECT o.id_pedido, CAST(o.valor_unitario * o.quantidade AS DECIMAL(33,2)) AS valor_total, o.data_criacao
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE p.status = false AND (p.avaliacao_fraude.status_fraude IS NULL OR p.avaliacao_fraude.status_fraude = false) AND o.data_criacao IS NOT NULL
)
SELECT CAST(date_trunc('month', data_criacao AT TIME ZONE 'UTC') AS DATE) AS mes,
       count(*) AS report_rows, count(DISTINCT id_pedido) AS orders,
       CAST(sum(valor_total) AS DECIMAL(38,2)) AS valor_total
FROM r GROUP BY 1

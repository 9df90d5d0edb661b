WITH ended AS (
  SELECT id_pedido, min(data_criacao) AS time FROM pedidos WHERE id_pedido IS NOT NULL GROUP BY id_pedido HAVING min(data_criacao) IS NOT NULL
), outcomes AS (
  SELECT id_pedido, CASE WHEN bool_or(status) THEN 'paid'
                         WHEN bool_or(status = false AND coalesce(avaliacao_fraude.status_fraude, false) = false) THEN 'declined_legitimate'
                         WHEN bool_or(status = false) THEN 'declined_fraud' ELSE 'unpaid' END AS outcome
  FROM pagamentos GROUP BY id_pedido
), owned AS (
  SELECT DISTINCT o.id_cliente, o.id_pedido, e.time, coalesce(s.outcome, 'unpaid') AS outcome,
         CAST(date_trunc('month', e.time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM pedidos o JOIN ended e USING (id_pedido) LEFT JOIN outcomes s USING (id_pedido) WHERE o.id_cliente IS NOT NULL
), firsts AS (
  SELECT id_cliente, month AS cohort, outcome AS first_outcome FROM owned
  QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY time, id_pedido) = 1
), sizes AS (
  SELECT cohort, first_outcome, count(*) AS customers FROM firsts GROUP BY ALL
)
SELECT cohort, first_outcome, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, customers,
       count(DISTINCT id_cliente) AS active, count(DISTINCT id_cliente) / customers AS retention
FROM owned JOIN firsts USING (id_cliente) JOIN sizes USING (cohort, first_outcome)
GROUP BY cohort, first_outcome, month, customers

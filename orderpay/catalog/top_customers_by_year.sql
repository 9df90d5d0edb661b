-- The ten customers with the largest order value in each calendar year (UTC).
WITH s AS (
SELECT CAST(year(data_criacao AT TIME ZONE 'UTC') AS INTEGER) AS ano, id_cliente,
       CAST(sum(valor_unitario * quantidade) AS DECIMAL(38,2)) AS valor_total
FROM pedidos WHERE data_criacao IS NOT NULL GROUP BY 1, 2
), r AS (
SELECT *, CAST(row_number() OVER (PARTITION BY ano
       ORDER BY valor_total DESC NULLS LAST, id_cliente ASC NULLS FIRST) AS INTEGER) AS "rank"
FROM s
)
SELECT ano, id_cliente, valor_total, "rank" FROM r WHERE "rank" <= 10

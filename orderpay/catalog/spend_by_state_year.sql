-- Order rows and value per state and calendar year (UTC) of creation.
SELECT uf, CAST(year(data_criacao AT TIME ZONE 'UTC') AS INTEGER) AS ano, count(*) AS order_rows,
       CAST(sum(valor_unitario * quantidade) AS DECIMAL(38,2)) AS valor_total
FROM pedidos GROUP BY 1, 2

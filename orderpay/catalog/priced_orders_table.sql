-- Every order row with its exact value.
SELECT *, CAST(valor_unitario * quantidade AS DECIMAL(33,2)) AS valor_total FROM pedidos

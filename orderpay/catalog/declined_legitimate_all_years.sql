-- The report for every year, with the order year (UTC).
SELECT * FROM (
SELECT o.id_pedido, o.uf, p.forma_pagamento, CAST(o.valor_unitario * o.quantidade AS DECIMAL(33,2)) AS valor_total, o.data_criacao,
       CAST(year(o.data_criacao AT TIME ZONE 'UTC') AS INTEGER) AS ano
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido
WHERE p.status = false AND (p.avaliacao_fraude.status_fraude IS NULL OR p.avaliacao_fraude.status_fraude = false) AND o.data_criacao IS NOT NULL
) r
ORDER BY ano, uf NULLS FIRST, forma_pagamento NULLS FIRST, data_criacao NULLS FIRST, id_pedido NULLS FIRST, valor_total NULLS FIRST

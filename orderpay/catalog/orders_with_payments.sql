-- Every order row paired with every payment attempt of the same order.
SELECT o.id_pedido, o.produto, o.valor_unitario, o.quantidade, o.data_criacao, o.uf, o.id_cliente,
       CAST(o.valor_unitario * o.quantidade AS DECIMAL(33,2)) AS valor_total, p.forma_pagamento, p.valor_pagamento, p.status, p.data_processamento,
       p.avaliacao_fraude.status_fraude AS status_fraude, p.avaliacao_fraude.score_fraude AS score_fraude
FROM pedidos o JOIN pagamentos p ON o.id_pedido = p.id_pedido

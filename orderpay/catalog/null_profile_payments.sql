-- NULL count per column and nested field of the payments table.
SELECT 'id_pedido' AS column_name, count(*) FILTER (WHERE p.id_pedido IS NULL) AS nulls, count(*) AS total_rows FROM pagamentos p
UNION ALL
SELECT 'forma_pagamento' AS column_name, count(*) FILTER (WHERE p.forma_pagamento IS NULL) AS nulls, count(*) AS total_rows FROM pagamentos p
UNION ALL
SELECT 'valor_pagamento' AS column_name, count(*) FILTER (WHERE p.valor_pagamento IS NULL) AS nulls, count(*) AS total_rows FROM pagamentos p
UNION ALL
SELECT 'status' AS column_name, count(*) FILTER (WHERE p.status IS NULL) AS nulls, count(*) AS total_rows FROM pagamentos p
UNION ALL
SELECT 'data_processamento' AS column_name, count(*) FILTER (WHERE p.data_processamento IS NULL) AS nulls, count(*) AS total_rows FROM pagamentos p
UNION ALL
SELECT 'avaliacao_fraude' AS column_name, count(*) FILTER (WHERE p.avaliacao_fraude IS NULL) AS nulls, count(*) AS total_rows FROM pagamentos p
UNION ALL
SELECT 'avaliacao_fraude.status_fraude' AS column_name, count(*) FILTER (WHERE p.avaliacao_fraude.status_fraude IS NULL) AS nulls, count(*) AS total_rows FROM pagamentos p
UNION ALL
SELECT 'avaliacao_fraude.score_fraude' AS column_name, count(*) FILTER (WHERE p.avaliacao_fraude.score_fraude IS NULL) AS nulls, count(*) AS total_rows FROM pagamentos p

-- Payments per method, status and fraud flag.
SELECT p.forma_pagamento, p.status, p.avaliacao_fraude.status_fraude AS status_fraude, count(*) AS payments FROM pagamentos p
GROUP BY 1, 2, 3

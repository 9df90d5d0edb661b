-- Share of assessed payments flagged as fraud, per method as given.
SELECT p.forma_pagamento,
       count(p.avaliacao_fraude.status_fraude) AS assessed,
       count(*) FILTER (WHERE p.avaliacao_fraude.status_fraude) AS flagged,
       count(*) FILTER (WHERE p.avaliacao_fraude.status_fraude IS NULL) AS unassessed,
       CASE WHEN count(p.avaliacao_fraude.status_fraude) > 0
            THEN (count(*) FILTER (WHERE p.avaliacao_fraude.status_fraude))::DOUBLE / count(p.avaliacao_fraude.status_fraude) END AS fraud_rate
FROM pagamentos p GROUP BY 1

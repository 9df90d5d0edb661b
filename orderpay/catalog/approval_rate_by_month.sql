-- Share of attempts approved per month of processing (UTC) and canonical method.
SELECT CAST(date_trunc('month', data_processamento AT TIME ZONE 'UTC') AS DATE) AS mes,
       translate(upper(trim(forma_pagamento)), 'ÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC') AS method_key,
       count(*) AS attempts, count(*) FILTER (WHERE status) AS approved,
       (count(*) FILTER (WHERE status))::DOUBLE / count(*) AS approval_rate
FROM pagamentos
WHERE status IS NOT NULL AND data_processamento IS NOT NULL
GROUP BY 1, 2

-- Payments per (status, fraud flag) pair.
SELECT p.status, p.avaliacao_fraude.status_fraude AS status_fraude, count(*) AS payments FROM pagamentos p
GROUP BY 1, 2 ORDER BY status NULLS FIRST, status_fraude NULLS FIRST

-- The (status, fraud flag) pairs that occur, ordered NULL, false, true.
SELECT DISTINCT p.status, p.avaliacao_fraude.status_fraude AS status_fraude FROM pagamentos p
ORDER BY status NULLS FIRST, status_fraude NULLS FIRST

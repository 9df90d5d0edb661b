-- Declined payment attempts not flagged as fraud, all payments.
SELECT * FROM pagamentos p WHERE p.status = false AND (p.avaliacao_fraude.status_fraude IS NULL OR p.avaliacao_fraude.status_fraude = false)

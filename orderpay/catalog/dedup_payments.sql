-- One copy of each distinct payment row.
SELECT DISTINCT * FROM pagamentos

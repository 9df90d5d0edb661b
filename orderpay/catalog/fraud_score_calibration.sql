-- Flag rate per anti-fraud score band of width 0.1.
WITH s AS (
SELECT CAST(least(floor(p.avaliacao_fraude.score_fraude * 10), 9) AS INTEGER) AS band,
       p.avaliacao_fraude.status_fraude AS flag, p.avaliacao_fraude.score_fraude AS score
FROM pagamentos p
WHERE p.avaliacao_fraude.status_fraude IS NOT NULL AND p.avaliacao_fraude.score_fraude BETWEEN 0 AND 1
)
SELECT band, count(*) AS assessed, count(*) FILTER (WHERE flag) AS flagged,
       (count(*) FILTER (WHERE flag))::DOUBLE / count(*) AS flag_rate,
       min(score) AS min_score, max(score) AS max_score
FROM s GROUP BY band

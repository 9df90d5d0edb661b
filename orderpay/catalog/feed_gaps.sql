WITH names AS (
  SELECT DISTINCT 'pedidos' AS feed, file_path, 'pedidos-[0-9-]*\.csv\.gz' AS pattern FROM pedidos_raw
  UNION ALL
  SELECT DISTINCT 'pagamentos', file_path, 'pagamentos-[0-9-]*\.json\.gz' FROM pagamentos_raw
), files AS (
  SELECT feed, nullif(regexp_extract(file_path, '(^|/)(feed=[^/]*)/', 2), '') AS source,
         regexp_full_match(regexp_extract(file_path, '[^/]*$'), pattern) AS dated,
         CAST(try_strptime(regexp_extract(file_path, '([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 1), '%Y-%m-%d') AS DATE) AS day
  FROM names
), days AS (
  SELECT feed, source, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM files WHERE dated AND day IS NOT NULL GROUP BY feed, source
)
SELECT d.feed, d.source, d.day, count(f.feed) AS misnamed_files
FROM days d LEFT JOIN files f ON f.feed = d.feed AND f.source IS NOT DISTINCT FROM d.source AND f.day = d.day
GROUP BY d.feed, d.source, d.day HAVING NOT coalesce(bool_or(f.dated), false)

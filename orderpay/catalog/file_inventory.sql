-- Landed files of both feeds: lines, dated name, header, file day, arrival and days late.
WITH f AS (
  SELECT file_path, 'pedidos' AS feed, count(*) AS lines, max(arrived_at) AS arrived_at,
         max(CASE WHEN line_number = 1 THEN line END) AS first_line
  FROM pedidos_raw GROUP BY file_path
  UNION ALL
  SELECT file_path, 'pagamentos' AS feed, count(*) AS lines, max(arrived_at) AS arrived_at,
         max(CASE WHEN line_number = 1 THEN line END) AS first_line
  FROM pagamentos_raw GROUP BY file_path
), n AS (
  SELECT *, regexp_extract(file_path, '[^/]*$') AS name FROM f
), d AS (
  SELECT *, CAST(try_strptime(regexp_extract(name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS file_day
  FROM n
)
SELECT file_path, feed, lines,
       CASE feed WHEN 'pedidos' THEN regexp_full_match(name, 'pedidos-[0-9-]*\.csv\.gz')
                 ELSE regexp_full_match(name, 'pagamentos-[0-9-]*\.json\.gz') END AS dated_name,
       CASE WHEN feed = 'pedidos' THEN coalesce(
            regexp_replace(regexp_replace(first_line, '^' || chr(65279), ''), chr(13) || '$', '')
              = 'id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente', false) END AS header_ok,
       file_day,
       arrived_at,
       CAST(date_diff('day', file_day, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_late
FROM d

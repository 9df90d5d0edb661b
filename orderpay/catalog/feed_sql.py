"""Reference SQL (DuckDB) for the queries over the landed-line tables.

The parsing rules of the two feeds are written once, as common table
expressions, and composed into one statement per query. Like the ``.sql``
files beside this module, they state what each query returns over views
named ``pedidos_raw`` and ``pagamentos_raw``; the tests compare the Spark
plans with them.
"""

from __future__ import annotations

TIME_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
ORDER_FILE = r"pedidos-[0-9-]*\.csv\.gz"
PAYMENT_FILE = r"pagamentos-[0-9-]*\.json\.gz"
NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _time(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '{TIME_SHAPE}') THEN TRY_CAST(CASE WHEN "
        f"regexp_matches({text}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {text} ELSE {text} || 'Z' END "
        f"AS TIMESTAMPTZ) END"
    )


def _text(path: str) -> str:
    """A text field: a JSON string as its value, another scalar as its JSON text, null as NULL."""
    return (
        f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN json_extract_string(j, '{path}') "
        f"WHEN json_type(j, '{path}') IN ('BOOLEAN', 'UBIGINT', 'BIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract(j, '{path}') AS VARCHAR) END"
    )


def order_ctes(dated_only: bool = False) -> str:
    """CTEs ending in ``parsed_orders``: every order data line, its raw fields and typed columns."""
    dated = f" AND regexp_full_match(regexp_extract(file_path, '[^/]*$'), '{ORDER_FILE}')" if dated_only else ""
    return f"""ord_lines AS (
  SELECT file_path, line_number, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM pedidos_raw
  WHERE line_number > 1{dated}
), ord_data AS (
  SELECT * FROM ord_lines WHERE t <> ''
), ord_parts AS (
  SELECT file_path, line_number, unnest(string_split(t, ';')) AS part,
         unnest(range(1, len(string_split(t, ';')) + 1)) AS ord
  FROM ord_data
), ord_quoted AS (
  SELECT *, coalesce(sum(length(part) - length(replace(part, '"', ''))) OVER (
              PARTITION BY file_path, line_number ORDER BY ord
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quotes_before
  FROM ord_parts
), ord_numbered AS (
  SELECT *, sum(CASE WHEN quotes_before % 2 = 0 THEN 1 ELSE 0 END) OVER (
              PARTITION BY file_path, line_number ORDER BY ord) AS field_no
  FROM ord_quoted
), ord_fields AS (
  SELECT file_path, line_number, field_no, replace(string_agg(part, ';' ORDER BY ord), '"', '') AS field
  FROM ord_numbered GROUP BY file_path, line_number, field_no
), ord_raw AS (
  SELECT file_path, line_number, count(*) AS n_fields,
         nullif(max(CASE WHEN field_no = 1 THEN field END), '') AS f1,
         nullif(max(CASE WHEN field_no = 2 THEN field END), '') AS f2,
         nullif(max(CASE WHEN field_no = 3 THEN field END), '') AS f3,
         nullif(max(CASE WHEN field_no = 4 THEN field END), '') AS f4,
         nullif(max(CASE WHEN field_no = 5 THEN field END), '') AS f5,
         nullif(max(CASE WHEN field_no = 6 THEN field END), '') AS f6,
         nullif(max(CASE WHEN field_no = 7 THEN field END), '') AS f7
  FROM ord_fields GROUP BY file_path, line_number
), ord_price AS (
  SELECT r.*, d.line,
    CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+(\\.[0-9]+)?') THEN round(TRY_CAST(f3 AS DECIMAL(38,10)), 2) END AS price
  FROM ord_raw r JOIN ord_data d USING (file_path, line_number)
), parsed_orders AS (
  SELECT file_path, line_number, line, n_fields, f3, f4, f5, f7,
    f1 AS id_pedido, f2 AS produto,
    CASE WHEN abs(price) < 10000000000 THEN CAST(price AS DECIMAL(12,2)) END AS valor_unitario,
    CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS quantidade,
    {_time('f5')} AS data_criacao,
    f6 AS uf,
    CASE WHEN regexp_full_match(f7, '[+-]?[0-9]+') THEN TRY_CAST(f7 AS BIGINT) END AS id_cliente
  FROM ord_price
)"""


def payment_ctes(flag_key: str = "status_fraude", dated_only: bool = False) -> str:
    """CTEs ending in ``parsed_payments``: every payment data line and its typed columns."""
    dated = f" AND regexp_full_match(regexp_extract(file_path, '[^/]*$'), '{PAYMENT_FILE}')" if dated_only else ""
    return f"""pay_lines AS (
  SELECT file_path, line_number, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM pagamentos_raw
  WHERE true{dated}
), pay_valid AS (
  SELECT *, CASE WHEN json_valid(t) THEN t END AS vt FROM pay_lines WHERE t <> ''
), pay_obj AS (
  SELECT *, CASE WHEN json_type(vt) = 'OBJECT' THEN vt END AS j FROM pay_valid
), pay_fields AS (
  SELECT *,
    json_type(j, '$.avaliacao_fraude') AS fraud_type,
    json_extract_string(j, '$.data_processamento') AS ts_text,
    CASE WHEN json_type(j, '$.valor_pagamento') IN {NUMBER_TYPES}
         THEN round(TRY_CAST(json_extract_string(j, '$.valor_pagamento') AS DECIMAL(38,10)), 2) END AS amount
  FROM pay_obj
), parsed_payments AS (
  SELECT file_path, line_number, line, j, fraud_type,
    {_text('$.id_pedido')} AS id_pedido,
    {_text('$.forma_pagamento')} AS forma_pagamento,
    CASE WHEN abs(amount) < 10000000000 THEN CAST(amount AS DECIMAL(12,2)) END AS valor_pagamento,
    CASE WHEN json_type(j, '$.status') = 'BOOLEAN' THEN CAST(json_extract(j, '$.status') AS BOOLEAN) END AS status,
    CASE WHEN json_type(j, '$.data_processamento') = 'VARCHAR' THEN {_time('ts_text')} END AS data_processamento,
    CASE WHEN fraud_type = 'OBJECT' THEN struct_pack(
      status_fraude := CASE WHEN json_type(j, '$.avaliacao_fraude.{flag_key}') = 'BOOLEAN'
                            THEN CAST(json_extract(j, '$.avaliacao_fraude.{flag_key}') AS BOOLEAN) END,
      score_fraude := CASE WHEN json_type(j, '$.avaliacao_fraude.score_fraude') IN {NUMBER_TYPES}
                           THEN CAST(json_extract(j, '$.avaliacao_fraude.score_fraude') AS DOUBLE) END) END
      AS avaliacao_fraude
  FROM pay_fields
)"""


ORDER_COLUMNS = "id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente"
PAYMENT_COLUMNS = "id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude"


def report(flag_key: str = "status_fraude", year_test: str | None = None) -> str:
    """The declined-but-legitimate report over both parsed feeds, in report order."""
    year = year_test or (
        "o.data_criacao >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND o.data_criacao < TIMESTAMPTZ '2026-01-01 00:00:00+00'"
    )
    return f"""WITH {order_ctes()}, {payment_ctes(flag_key)}
SELECT o.id_pedido, o.uf, p.forma_pagamento,
       CAST(o.valor_unitario * o.quantidade AS DECIMAL(33,2)) AS valor_total, o.data_criacao
FROM parsed_orders o JOIN parsed_payments p ON o.id_pedido = p.id_pedido
WHERE p.status = false
  AND (p.avaliacao_fraude.status_fraude IS NULL OR p.avaliacao_fraude.status_fraude = false)
  AND {year}
ORDER BY uf NULLS FIRST, forma_pagamento NULLS FIRST, data_criacao NULLS FIRST, id_pedido NULLS FIRST,
         valor_total NULLS FIRST
"""


CURRENT_YEAR = "year(o.data_criacao AT TIME ZONE 'UTC') = year(current_timestamp AT TIME ZONE 'UTC')"

ORDER_REASON = """CASE WHEN n_fields <> 7 THEN 'field_count'
       WHEN (f3 IS NOT NULL AND valor_unitario IS NULL) OR (f4 IS NOT NULL AND quantidade IS NULL)
         OR (f7 IS NOT NULL AND id_cliente IS NULL) THEN 'bad_number'
       WHEN f5 IS NOT NULL AND data_criacao IS NULL THEN 'bad_time' END"""


def _present(path: str) -> str:
    return f"coalesce(json_type(j, '{path}') <> 'NULL', false)"


PAYMENT_REASON = f"""CASE WHEN j IS NULL THEN 'malformed'
       WHEN ({_present('$.id_pedido')} AND id_pedido IS NULL)
         OR ({_present('$.forma_pagamento')} AND forma_pagamento IS NULL)
         OR ({_present('$.valor_pagamento')} AND valor_pagamento IS NULL)
         OR ({_present('$.status')} AND status IS NULL)
         OR ({_present('$.data_processamento')} AND data_processamento IS NULL)
         OR ({_present('$.avaliacao_fraude')} AND avaliacao_fraude IS NULL)
         OR (avaliacao_fraude IS NOT NULL AND (
              ({_present('$.avaliacao_fraude.status_fraude')} AND avaliacao_fraude.status_fraude IS NULL)
           OR ({_present('$.avaliacao_fraude.score_fraude')} AND avaliacao_fraude.score_fraude IS NULL)))
         THEN 'bad_type'
       WHEN len(list_filter(json_keys(j), lambda k: k NOT IN ('id_pedido', 'forma_pagamento', 'valor_pagamento',
                'status', 'data_processamento', 'avaliacao_fraude'))) > 0
         OR (fraud_type = 'OBJECT' AND len(list_filter(json_keys(j, '$.avaliacao_fraude'),
                lambda k: k NOT IN ('status_fraude', 'score_fraude'))) > 0)
         THEN 'unknown_key' END"""


def _repair(feed: str, parsed: str, field: str, value: str, where: str) -> str:
    return f"""SELECT '{feed}' AS feed, file_path, line_number, '{field}' AS field, repaired_value
FROM (SELECT file_path, line_number, {value} AS repaired_value FROM {parsed} WHERE {where}) WHERE repaired_value IS NOT NULL"""


def _money_text(text: str) -> str:
    amount = f"round(TRY_CAST({text} AS DECIMAL(38,10)), 2)"
    return f"CASE WHEN abs({amount}) < 10000000000 THEN CAST(CAST({amount} AS DECIMAL(12,2)) AS VARCHAR) END"


def _day_first(text: str) -> str:
    shape = "[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}"
    return f"CASE WHEN regexp_full_match({text}, '{shape}') THEN strftime(try_strptime({text}, '%d/%m/%Y %H:%M'), '%Y-%m-%d %H:%M:%S') END"


def _json_text(key: str) -> str:
    return f"CASE WHEN json_type(j, '$.{key}') = 'VARCHAR' THEN json_extract_string(j, '$.{key}') END"


REPAIRS = "\nUNION ALL\n".join([
    _repair("pedidos", "parsed_orders", "valor_unitario", _money_text("replace(f3, ',', '.')"), "regexp_full_match(f3, '-?[0-9]+,[0-9]+')"),
    _repair("pedidos", "parsed_orders", "data_criacao", _day_first("f5"), "true"),
    _repair("pagamentos", "parsed_payments", "valor_pagamento", _money_text(_json_text("valor_pagamento")),
            f"regexp_full_match({_json_text('valor_pagamento')}, '-?[0-9]+(\\.[0-9]+)?')"),
    _repair("pagamentos", "parsed_payments", "data_processamento", _day_first(_json_text("data_processamento")), "true"),
    _repair("pagamentos", "parsed_payments", "status", _json_text("status"), f"{_json_text('status')} IN ('true', 'false')"),
    _repair("pagamentos", "parsed_payments", "status_fraude", "json_extract_string(j, '$.avaliacao_fraude.fraude')",
            "json_type(j, '$.avaliacao_fraude.fraude') = 'BOOLEAN' AND coalesce(json_type(j, '$.avaliacao_fraude.status_fraude'), 'NULL') = 'NULL'"),
])


def _audit(feed: str, parsed: str, reason: str, columns: str) -> str:
    return f"""SELECT '{feed}' AS feed, file_path, min(arrived_at) AS arrived_at, count(*) AS lines, count(*) FILTER (good IS NULL) AS skipped,
       count(*) FILTER (NOT good) AS rejected, count(*) FILTER (good AND copy > 1) AS repeated, count(*) FILTER (good AND copy = 1) AS new_rows
FROM {feed}_raw LEFT JOIN (
  SELECT file_path, line_number, good, row_number() OVER (PARTITION BY good, parsed ORDER BY arrived_at, file_path, line_number) AS copy
  FROM (SELECT file_path, line_number, {reason} IS NULL AS good, row({columns}) AS parsed FROM {parsed})
  JOIN (SELECT file_path, line_number, arrived_at FROM {feed}_raw) USING (file_path, line_number)
) USING (file_path, line_number)
GROUP BY file_path"""


FEED_SQL = {
    "ingest_orders": f"WITH {order_ctes()}\nSELECT {ORDER_COLUMNS} FROM parsed_orders\n",
    "ingest_orders_dated": f"WITH {order_ctes(dated_only=True)}\nSELECT {ORDER_COLUMNS} FROM parsed_orders\n",
    "ingest_payments": f"WITH {payment_ctes()}\nSELECT {PAYMENT_COLUMNS} FROM parsed_payments\n",
    "ingest_payments_dated": f"WITH {payment_ctes(dated_only=True)}\nSELECT {PAYMENT_COLUMNS} FROM parsed_payments\n",
    "ingest_payments_fraud_key": f"WITH {payment_ctes('fraude')}\nSELECT {PAYMENT_COLUMNS} FROM parsed_payments\n",
    "ingest_orders_quarantine": f"""WITH {order_ctes()}
SELECT * FROM (SELECT file_path, line_number, line, {ORDER_REASON} AS reason FROM parsed_orders) q
WHERE reason IS NOT NULL
""",
    "ingest_payments_quarantine": f"""WITH {payment_ctes()}
SELECT * FROM (SELECT file_path, line_number, line, {PAYMENT_REASON} AS reason FROM parsed_payments) q
WHERE reason IS NOT NULL
""",
    "report_job": report(),
    "report_job_rerun": report(),
    "report_publish_atomic": report(),
    "report_job_fraud_key": report("fraude"),
    "report_job_current_year": report(year_test=CURRENT_YEAR),
    "feed_repair_job": f"WITH {order_ctes()}, {payment_ctes()}\n{REPAIRS}\n",
    "load_audit_job": f"""WITH {order_ctes()}, {payment_ctes()}
{_audit("pedidos", "parsed_orders", f"({ORDER_REASON})", ORDER_COLUMNS)}
UNION ALL
{_audit("pagamentos", "parsed_payments", f"({PAYMENT_REASON})", PAYMENT_COLUMNS)}
""",
    "order_ledger_job": f"""WITH {order_ctes()}, {payment_ctes()}, o AS (
  SELECT DISTINCT {ORDER_COLUMNS} FROM parsed_orders WHERE id_pedido IS NOT NULL
), p AS (
  SELECT DISTINCT {PAYMENT_COLUMNS} FROM parsed_payments
), per_order AS (
  SELECT id_pedido, min(data_criacao) AS data_criacao, max(uf) AS uf, max(id_cliente) AS id_cliente,
         CASE WHEN bool_and(valor_unitario IS NOT NULL AND quantidade IS NOT NULL)
              THEN CAST(sum(valor_unitario * quantidade) AS DECIMAL(38,2)) END AS order_value
  FROM o GROUP BY id_pedido
), outcomes AS (
  SELECT id_pedido, count(*) AS attempts, count(*) FILTER (status = false) AS declined, count(*) FILTER (status) AS approved,
         count(*) FILTER (status = false AND coalesce(avaliacao_fraude.status_fraude, false) = false) AS legitimate
  FROM p GROUP BY id_pedido
)
SELECT o.*, coalesce(attempts, 0) AS attempts, coalesce(declined, 0) AS declined, coalesce(approved, 0) AS approved,
       CASE WHEN approved > 0 THEN 'paid' WHEN legitimate > 0 THEN 'declined_legitimate'
            WHEN declined > 0 THEN 'declined_fraud' ELSE 'unpaid' END AS outcome
FROM per_order o LEFT JOIN outcomes USING (id_pedido)
""",
    "report_restatement": f"""WITH {order_ctes()}, {payment_ctes()}, pairs AS (
  SELECT CAST(date_trunc('month', o.data_criacao AT TIME ZONE 'UTC') AS DATE) AS mes,
         o.valor_unitario * o.quantidade AS value, greatest(ol.arrived_at, pl.arrived_at) AS known
  FROM parsed_orders o JOIN pedidos_raw ol USING (file_path, line_number)
  JOIN parsed_payments p ON p.id_pedido = o.id_pedido
  JOIN pagamentos_raw pl ON pl.file_path = p.file_path AND pl.line_number = p.line_number
  WHERE p.status = false AND coalesce(p.avaliacao_fraude.status_fraude, false) = false
    AND year(o.data_criacao AT TIME ZONE 'UTC') = 2025
), timed AS (
  SELECT *, CAST(known AS TIMESTAMPTZ) < CAST(mes + INTERVAL 2 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC' AS in_time FROM pairs
)
SELECT mes, count(*) FILTER (in_time) AS rows_at_close, CAST(sum(value) FILTER (in_time) AS DECIMAL(38,2)) AS value_at_close,
       count(*) AS rows_now, CAST(sum(value) AS DECIMAL(38,2)) AS value_now
FROM timed GROUP BY mes
""",
}

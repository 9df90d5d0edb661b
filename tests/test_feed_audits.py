"""Audits of landed files. All file names and lines are made up for the tests, broken ones included."""

import datetime as dt

from pyspark.sql import functions as F

from orderpay.plans.feeds import feed_gaps, file_inventory, payment_feed_keys
from orderpay.plans.load_audit import write_load_audit

LINES = "file_path string, line_number bigint, line string, arrived_at timestamp"
LANDED = dt.datetime(2025, 4, 1)


def landed(spark, rows):
    return spark.createDataFrame([(path, 1, line, LANDED + dt.timedelta(days=days)) for path, line, days in rows], LINES)


def test_keys_and_types_of_any_depth(spark):
    lines = landed(spark, [(f"p-{k}.json", line, k) for k, line in enumerate([
        '{"a":1,"b":{"c":{"d":null},"e":[{"f":1}]}}', '{"a":1.5,"a.b":true,"A":"x"}\r', '{"a":{"b":false},"a.b":false}', "", "\r",
        '{"a":1} x', '{"a":NaN}', "[1]", "{", "null", '{"\\u0061":1,"a":"2"}', "{}", '{"a":' + "9" * 5000 + "}", '{"deep":' + "[" * 200_000 + "}",
    ])])
    got = {(r.key_path, r.json_type): (r.lines, (r.first_seen - LANDED).days, (r.last_seen - LANDED).days) for r in payment_feed_keys(lines.repartition(3)).collect()}
    assert got == {
        ("a", "number"): (3, 0, 12), ("a", "object"): (1, 2, 2), ("a", "string"): (1, 10, 10), ("A", "string"): (1, 1, 1),
        ("a.b", "boolean"): (2, 1, 2), ("b", "object"): (1, 0, 0), ("b.c", "object"): (1, 0, 0), ("b.c.d", "null"): (1, 0, 0),
        ("b.e", "array"): (1, 0, 0), ("", "malformed"): (6, 5, 13),
    }
    assert payment_feed_keys(lines.limit(0)).collect() == []


def test_gaps_of_each_source(spark):
    orders = landed(spark, [(f"landing/pedidos/{path}", "x", 0) for path in (
        "feed=1/pedidos-2025-01-01.csv.gz", "feed=1/pedidos-2025-01-04.csv.gz", "reenvio/feed=1/pedidos-2025-01-02-old.csv.gz",
        "feed=1/copia-pedidos-2025-01-02.csv.gz", "feed=1/pedidos-2025-01-09.csv.gz.tmp", "feed=2/pedidos-2025-01-03.csv.gz",
        "pedidos-2025-02-01.csv.gz", "pedidos-2025-02-03.csv.gz", "feed=1/pedidos-2025-13-03.csv.gz",
    )])
    payments = landed(spark, [("feed=1/pagamentos-2025-01-02.json.gz", "{}", 0)])
    got = sorted((r.feed, str(r.source), r.day.isoformat(), r.misnamed_files) for r in feed_gaps(file_inventory(orders, payments)).collect())
    assert got == [("pedidos", "None", "2025-02-02", 0), ("pedidos", "feed=1", "2025-01-02", 2), ("pedidos", "feed=1", "2025-01-03", 0)]


def test_load_audit_accounts_for_every_line(spark, scratch_dir):
    header, row = "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente", "a;p;1.00;1;2025-01-01 10:00:00;SP;1"
    same = "a;p;1.0;1;2025-01-01T10:00:00Z;SP;1"  # another spelling of the same row
    # made-up files: the later path landed first
    orders = {("z", 1): [header, row, same, "", "too;few", "b" + row[1:]], ("a", 2): [header, row, "\r"], ("empty", 2): [header]}
    paid = '{"id_pedido": "a", "valor_pagamento": 1.0}'
    payments = {("p", 1): [paid, paid, "no json", ""], ("q", 1): [paid], (None, 3): ['{"id_pedido": "b"}']}

    def lines(files):
        made = [(path or "none", i + 1, line, day) for (path, day), content in files.items() for i, line in enumerate(content)]
        return spark.createDataFrame(made, "file_path string, line_number long, line string, day int").withColumn(
            "arrived_at", F.timestamp_seconds(F.col("day") * 86400))

    output = write_load_audit(lines(orders), lines(payments), f"{scratch_dir}/audit")
    got = {(r.feed, r.file_path): (r.lines, r.skipped, r.rejected, r.repeated, r.new_rows) for r in spark.read.parquet(output).collect()}
    assert got == {
        ("pedidos", "z"): (6, 2, 1, 1, 2), ("pedidos", "a"): (3, 2, 0, 1, 0), ("pedidos", "empty"): (1, 1, 0, 0, 0),
        ("pagamentos", "p"): (4, 1, 1, 1, 1), ("pagamentos", "q"): (1, 0, 0, 1, 0), ("pagamentos", "none"): (1, 0, 0, 0, 1),
    }

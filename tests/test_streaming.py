"""Streaming jobs: exactly-once across restarts, re-landed copies and late files."""

import gzip
import os

from orderpay.sources.landed import numbered_lines, read_landed_files, whole_files
from orderpay.streaming import jobs

HEADER = "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente"


def _land(root, rel, lines, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def _payment(order, status, when, flag="false"):
    return (f'{{"id_pedido": "{order}", "forma_pagamento": "PIX", "valor_pagamento": 10.0, "status": {status}, '
            f'"data_processamento": "{when}", "avaliacao_fraude": {{"status_fraude": {flag}, "score_fraude": 0.1}}}}')


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_order_ingest_resumes_without_repeating_files(spark, scratch_dir):
    # made-up order files for the test
    land, table, cp = (os.path.join(scratch_dir, d) for d in ("landing", "table", "cp"))
    _land(land, "pedidos/feed=000/pedidos-2025-01-01.csv.gz", [HEADER, "a;p;1.00;1;2025-01-01 10:00:00;SP;1"], 1_735_700_000)
    _land(land, "pedidos/feed=000/pedidos-2025-01-02.csv.gz", [HEADER, "b;p;2.00;1;2025-01-02 10:00:00;SP;1"], 1_735_800_000)
    _run(jobs.ingest_orders(spark, land, table, cp, max_files_per_trigger=1))
    _land(land, "pedidos/reenvio/feed=000/pedidos-2025-01-01.csv.gz", [HEADER, "a;p;1.00;1;2025-01-01 10:00:00;SP;1"], 1_735_900_000)
    _run(jobs.ingest_orders(spark, land, table, cp))
    _run(jobs.ingest_orders(spark, land, table, cp))
    got = sorted(r.id_pedido for r in spark.read.parquet(table).collect())
    assert got == ["a", "a", "b"]


def test_packed_order_files_give_the_rows_of_the_files(spark, scratch_dir):
    # made-up order files for the test; the second one has no header, so its first line is skipped
    land, packs, changes, cp = (os.path.join(scratch_dir, d) for d in ("landing", "packs", "changes", "cp"))
    _land(land, "pedidos-2025-01-01.csv.gz", [HEADER, "a;p;1.00;1;2025-01-01 10:00:00;SP;1", "", "b;p;2.00;3;2025-01-01 10:00:00;SP;1"], 1_735_700_000)
    _land(land, "pedidos-2025-01-02.csv.gz", ["c;p;4.00;1;2025-01-02 10:00:00;SP;1", "d;p;8.00;1;2025-01-02 10:00:00;SP;2"], 1_735_800_000)
    lines = read_landed_files(spark, land)
    whole_files(lines).coalesce(1).write.parquet(packs)
    assert numbered_lines(spark.read.parquet(packs)).select(lines.columns).exceptAll(lines).isEmpty()
    for _ in range(2):
        _run(jobs.customer_spend(spark, packs, changes, cp, packed=True))
    totals = jobs.current_totals(spark, changes, ["id_cliente"], ["valor_total"]).collect()
    assert {r.id_cliente: int(r.valor_total) for r in totals} == {1: 7, 2: 8}


def test_running_aggregates_and_dedup_across_restarts(spark, scratch_dir):
    # made-up payment files for the test
    land = os.path.join(scratch_dir, "landing")
    day1 = [_payment("a", "false", "2025-03-01 10:00:00"), _payment("a", "false", "2025-03-01 10:00:00"),
            _payment("b", "true", "2025-03-01 11:00:00")]
    _land(land, "pagamentos/pagamentos-2025-03-01.json.gz", day1, 1_740_900_000)
    changes, cp = os.path.join(scratch_dir, "changes"), os.path.join(scratch_dir, "cp")
    dedup, dcp = os.path.join(scratch_dir, "dedup"), os.path.join(scratch_dir, "dcp")
    daily, ycp = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ycp")
    _run(jobs.status_profile(spark, land, changes, cp))
    _run(jobs.dedup_payments(spark, land, dedup, dcp))
    _run(jobs.declined_by_day(spark, land, daily, ycp))
    # a re-landed copy of day 1 and a late file for an old day
    _land(land, "pagamentos/reenvio/pagamentos-2025-03-01.json.gz", day1, 1_741_000_000)
    _land(land, "pagamentos/pagamentos-2025-01-15.json.gz", [_payment("c", "false", "2025-01-15 09:00:00", "null")],
          1_749_000_000)
    _run(jobs.status_profile(spark, land, changes, cp))
    _run(jobs.dedup_payments(spark, land, dedup, dcp))
    _run(jobs.declined_by_day(spark, land, daily, ycp))
    profile = {(r.status, r.status_fraude): r.payments
               for r in jobs.current_totals(spark, changes, ["status", "status_fraude"], ["payments"]).collect()}
    assert profile == {(False, False): 4, (True, False): 2, (False, None): 1}
    assert sorted(r.id_pedido for r in spark.read.parquet(dedup).collect()) == ["a", "b", "c"]
    per_day = {(str(r.dia), r.forma_pagamento): r.declined
               for r in jobs.current_totals(spark, daily, ["dia", "forma_pagamento"], ["declined"]).collect()}
    assert per_day == {("2025-03-01", "PIX"): 4, ("2025-01-15", "PIX"): 1}


def test_report_stream_counts_each_landed_payment_once(spark, scratch_dir):
    # made-up orders and payment files for the test
    orders = spark.createDataFrame(
        [("a", "Mesa", "10.00", 2, "2025-03-01 09:00:00", "SP", 1),
         ("b", "Cadeira", "5.00", 1, "2024-03-01 09:00:00", "RJ", 2)],
        "id_pedido string, produto string, valor_unitario string, quantidade long, data_criacao string, "
        "uf string, id_cliente long",
    ).selectExpr("id_pedido", "produto", "CAST(valor_unitario AS DECIMAL(12,2)) AS valor_unitario", "quantidade",
                 "CAST(data_criacao || 'Z' AS TIMESTAMP) AS data_criacao", "uf", "id_cliente")
    land, table, cp = (os.path.join(scratch_dir, d) for d in ("landing", "table", "cp"))
    _land(land, "pagamentos-2025-03-01.json.gz",
          [_payment("a", "false", "2025-03-01 10:00:00"), _payment("b", "false", "2025-03-01 10:00:00")], 1_740_900_000)
    _run(jobs.report(spark, orders, land, table, cp))
    _land(land, "pagamentos-2025-03-02.json.gz",
          [_payment("a", "false", "2025-03-02 10:00:00"), _payment("a", "true", "2025-03-02 11:00:00")], 1_741_000_000)
    _run(jobs.report(spark, orders, land, table, cp))
    _run(jobs.report(spark, orders, land, table, cp))
    rows = sorted((r.id_pedido, str(r.valor_total)) for r in jobs.report_rows(spark, table).collect())
    assert rows == [("a", "20.00"), ("a", "20.00")]

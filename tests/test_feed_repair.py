"""Readable values that strict parsing refuses. All lines are made up for the tests, broken ones included."""

import json

from orderpay.sources.feed_repair import repaired_orders, repaired_payments, repairs, with_repairs
from orderpay.sources.orders_feed import parse_order_lines
from orderpay.sources.payments_feed import parse_payment_lines

LINES = "file_path string, line_number bigint, line string"


def landed(spark, lines):
    return spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 2)], LINES)


def found(df):
    return sorted((r.line_number, r.field, r.repaired_value) for r in df.collect())


def test_order_repairs(spark):
    prices = ["1234,50", "-0,005", "1.234,50", "12,", "99999999999,00", "7.5", ""]
    times = ["31/12/2025 18:30", "31/02/2025 18:30", "1/12/2025 18:30", "2025-01-01 00:00:00", "01/01/2025 24:30", "", "01/02/2025 03:04"]
    lines = landed(spark, [f"a;p;{price};1;{time};SP;1" for price, time in zip(prices, times, strict=True)])
    repaired = repaired_orders(lines)
    assert found(repairs("pedidos", repaired)) == [
        (2, "data_criacao", "2025-12-31 18:30:00"), (2, "valor_unitario", "1234.50"), (3, "valor_unitario", "-0.01"), (8, "data_criacao", "2025-02-01 03:04:00")]
    before, after = parse_order_lines(lines).collect(), with_repairs(repaired).collect()
    changed = [(i, c) for i, (b, a) in enumerate(zip(before, after, strict=True), 2) for c in b.asDict() if b[c] != a[c]]
    assert sorted(changed) == [(2, "data_criacao"), (2, "valor_unitario"), (3, "valor_unitario"), (8, "data_criacao")]


def test_payment_repairs(spark):
    made = [
        {"valor_pagamento": "10.5", "status": "false", "data_processamento": "05/03/2025 07:08", "avaliacao_fraude": {"fraude": True}},
        {"valor_pagamento": "1e3", "status": "TRUE", "avaliacao_fraude": {"fraude": "true"}},
        {"valor_pagamento": 3, "status": True, "avaliacao_fraude": {"fraude": True, "status_fraude": False}},
        {"valor_pagamento": "10.5\n", "status": 1, "avaliacao_fraude": {"fraude": False, "status_fraude": None, "score_fraude": 0.5}},
        {"avaliacao_fraude": '{"fraude": true}'}, {"avaliacao_fraude": {"fraude": True, "status_fraude": "x"}},
    ]
    lines = landed(spark, [*map(json.dumps, made), '{"status": "true"} x', "", '["status", "true"]'])
    repaired = repaired_payments(lines)
    assert found(repairs("pagamentos", repaired)) == [
        (2, "data_processamento", "2025-03-05 07:08:00"), (2, "status", "false"), (2, "status_fraude", "true"), (2, "valor_pagamento", "10.50"),
        (5, "status_fraude", "false")]
    before, after = parse_payment_lines(lines).collect(), with_repairs(repaired).collect()
    assert after[0].status is False and after[0].avaliacao_fraude.status_fraude is True and str(after[0].valor_pagamento) == "10.50"
    assert after[3].avaliacao_fraude == (False, 0.5)
    assert [b == a for b, a in zip(before, after, strict=True)] == [False, True, True, False, True, True, True, True]

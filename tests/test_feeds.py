"""The feed parsers against a plain-Python statement of the parsing rules."""

import datetime as dt
import gzip
import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from orderpay import catalog
from orderpay.sources import orders_feed, payments_feed
from orderpay.sources.landed import dated_files_only
from orderpay.sources.tables import read_order_lines, read_payment_lines
from tests import feed_rules
from tests.compare import normalize

SCALES = ["sf0.01", "odd"]


def _lines(df):
    return [(r.file_path, r.line_number, r.line) for r in df.select("file_path", "line_number", "line").collect()]


def _norm(rows):
    return Counter(tuple(normalize(v) for v in row) for row in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_orders_matches_rules(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    got = _norm(tuple(r) for r in catalog.ingest_orders(spark, tables).collect())
    want = _norm(typed for typed, _, _ in feed_rules.order_rows(_lines(read_order_lines(spark, tables))))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_order_quarantine_matches_rules(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    lines = read_order_lines(spark, tables)
    good, bad = orders_feed.split_order_lines(lines)
    expected = list(feed_rules.order_rows(_lines(lines)))
    want_bad = Counter((*key, reason) for _, reason, key in expected if reason)
    got_bad = Counter(tuple(r) for r in bad.collect())
    assert got_bad == want_bad
    want_good = _norm(typed for typed, reason, _ in expected if reason is None)
    assert _norm(tuple(r) for r in good.collect()) == want_good
    assert good.count() + bad.count() == len(expected)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("flag_key", ["status_fraude", "fraude"])
def test_ingest_payments_matches_rules(spark, data_dir, scale, flag_key):
    tables = f"{data_dir}/{scale}"
    lines = read_payment_lines(spark, tables)
    got = _norm(tuple(r) for r in payments_feed.parse_payment_lines(lines, fraud_flag_key=flag_key).collect())
    want = _norm(row for row, _, _ in feed_rules.payment_rows(_lines(lines), flag_key))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_payment_quarantine_matches_rules(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    lines = read_payment_lines(spark, tables)
    good, bad = payments_feed.split_payment_lines(lines)
    expected = list(feed_rules.payment_rows(_lines(lines)))
    want_bad = Counter((*key, reason) for _, reason, key in expected if reason)
    assert Counter(tuple(r) for r in bad.collect()) == want_bad
    assert good.count() + bad.count() == len(expected)


def test_fraud_key_changes_only_the_flag(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    a = catalog.ingest_payments(spark, tables).drop("avaliacao_fraude")
    b = catalog.ingest_payments_fraud_key(spark, tables).drop("avaliacao_fraude")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dated_file_selection(spark):
    # made-up landed lines for the test
    rows = [
        ("landing/pedidos/feed=000/2025/03/pedidos-2025-03-14.csv.gz", 2, "a;p;1.00;1;2025-03-14 10:00:00;SP;1"),
        ("landing/pedidos/reenvio/feed=000/2025/03/pedidos-2025-03-14.csv.gz", 2, "a;p;1.00;1;2025-03-14 10:00:00;SP;1"),
        ("landing/pedidos/feed=000/2025/03/pedidos-2025-03-14-old.csv.gz", 2, "b;p;1.00;1;2025-03-14 10:00:00;SP;1"),
        ("landing/pedidos/feed=000/2025/03/pedidos_2025-03-14.csv", 2, "c;p;1.00;1;2025-03-14 10:00:00;SP;1"),
        ("landing/pedidos/feed=000/2025/03/pedidos-2025-03-14.csv.gz.tmp", 2, "d;p;1.00;1;2025-03-14 10:00:00;SP;1"),
        ("landing/pedidos/feed=000/2025/03/copia-pedidos-2025-03-14.csv.gz", 2, "e;p;1.00;1;2025-03-14 10:00:00;SP;1"),
        ("landing/pedidos/feed=000/2025/03/Pedidos-2025-03-14.csv.gz", 2, "f;p;1.00;1;2025-03-14 10:00:00;SP;1"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_number bigint, line string")
    got = sorted(r.id_pedido for r in orders_feed.parse_order_lines(dated_files_only(lines, "pedidos")).collect())
    assert got == ["a", "a"]


def test_order_edge_cases(spark):
    # made-up order lines covering the dirty shapes of the feed
    header = "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente"
    texts = [
        header,
        "o1;Mesa;19.99;3;2025-06-01 10:00:00;SP;7",
        'o2;"Kit; com cabo";1,5;n/a;14/03/2025 10:22;SP;8',
        "o3;Cadeira;12.345;2;2025-12-31T23:59:59.999999-03:00; sp ;9\r",
        "o4;Curta;1.00",
        "o5;Longa;1.00;1;2025-01-01T00:00:00Z;RJ;1;extra;campo",
        "",
        "\r",
        "o6;;99999999999.99;;;;",
        "o7;Data;1.00;1;2025-01-01;SP;1",
    ]
    lines = spark.createDataFrame(
        [("f.csv.gz", i + 1, t) for i, t in enumerate(texts)], "file_path string, line_number bigint, line string"
    )
    rows = {r.id_pedido: r for r in orders_feed.parse_order_lines(lines).collect()}
    assert set(rows) == {"o1", "o2", "o3", "o4", "o5", "o6", "o7"}
    assert str(rows["o1"].valor_unitario) == "19.99" and rows["o1"].quantidade == 3
    assert rows["o2"].produto == "Kit; com cabo" and rows["o2"].valor_unitario is None
    assert rows["o2"].quantidade is None and rows["o2"].data_criacao is None
    assert str(rows["o3"].valor_unitario) == "12.35" and rows["o3"].uf == " sp "
    assert rows["o3"].data_criacao == dt.datetime(2026, 1, 1, 2, 59, 59, 999999)
    assert rows["o4"].quantidade is None and rows["o4"].uf is None
    assert rows["o5"].id_cliente == 1
    assert rows["o6"].produto is None and rows["o6"].valor_unitario is None
    assert rows["o7"].data_criacao is None
    _, bad = orders_feed.split_order_lines(lines)
    reasons = {r.line.split(";")[0]: r.reason for r in bad.collect()}
    assert reasons == {"o2": "bad_number", "o4": "field_count", "o5": "field_count",
                       "o6": "bad_number", "o7": "bad_time"}


def test_payment_edge_cases(spark):
    # made-up payment lines covering the dirty shapes of the feed
    texts = [
        '{"id_pedido": "p1", "forma_pagamento": "PIX", "valor_pagamento": 12.345, "status": false, '
        '"data_processamento": "2025-03-14T10:22:31Z", "avaliacao_fraude": {"status_fraude": false, "score_fraude": 0.2}}',
        '{"id_pedido": "p2", "status": "false", "valor_pagamento": "10.00", "avaliacao_fraude": null}',
        '{"id_pedido": "p3", "avaliacao_fraude": {"fraude": true, "score_fraude": 0.9}, "parcelas": 3}',
        '{"id_pedido": "p4", "valor_pagamento": 1e10, "avaliacao_fraude": "x"}',
        '{"id_pedido": "p5", "forma_pagamento": "CART\\u00c3O", "status": true',
        "",
        '{"id_pedido": "p6", "data_processamento": "14/03/2025 10:22", "avaliacao_fraude": {}}\r',
    ]
    lines = spark.createDataFrame(
        [("p.json.gz", i + 1, t) for i, t in enumerate(texts)], "file_path string, line_number bigint, line string"
    )
    parsed = payments_feed.parse_payment_lines(lines).collect()
    assert len(parsed) == 6
    rows = {r.id_pedido: r for r in parsed}
    assert str(rows["p1"].valor_pagamento) == "12.35" and rows["p1"].status is False
    assert rows["p1"].data_processamento == dt.datetime(2025, 3, 14, 10, 22, 31)
    assert rows["p2"].status is None and rows["p2"].valor_pagamento is None and rows["p2"].avaliacao_fraude is None
    assert rows["p3"].avaliacao_fraude.status_fraude is None and rows["p3"].avaliacao_fraude.score_fraude == 0.9
    assert rows["p4"].valor_pagamento is None and rows["p4"].avaliacao_fraude is None
    assert rows[None] is not None and all(v is None for v in rows[None])
    assert rows["p6"].data_processamento is None and tuple(rows["p6"].avaliacao_fraude) == (None, None)
    flagged = {r.id_pedido: r for r in payments_feed.parse_payment_lines(lines, fraud_flag_key="fraude").collect()}
    assert flagged["p3"].avaliacao_fraude.status_fraude is True
    _, bad = payments_feed.split_payment_lines(lines)
    reasons = sorted((r.line_number, r.reason) for r in bad.collect())
    assert reasons == [(2, "bad_type"), (3, "unknown_key"), (4, "bad_type"), (5, "malformed"), (7, "bad_type")]


def _write_gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_read_landed_files_any_depth_gzip_and_plain(spark, scratch_dir):
    # made-up order files for the test
    header = "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente"
    _write_gz(f"{scratch_dir}/feed=000/2025/03/pedidos-2025-03-14.csv.gz",
              [header, "a;p;1.00;2;2025-03-14 10:00:00;SP;1", "b;p;2.00;1;2025-03-14 11:00:00;RJ;2"])
    os.makedirs(f"{scratch_dir}/deep/er/still", exist_ok=True)
    with open(f"{scratch_dir}/deep/er/still/pedidos-2025-03-15.csv", "w") as f:
        f.write(header + "\r\nc;p;3.00;1;2025-03-15 10:00:00;MG;3\r\n")
    got = sorted(r.id_pedido for r in orders_feed.read_orders(spark, scratch_dir).collect())
    assert got == ["a", "b", "c"]
    dated = sorted(r.id_pedido for r in orders_feed.read_orders(spark, scratch_dir, dated_only=True).collect())
    assert dated == ["a", "b"]


def test_missing_input_path_raises(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        orders_feed.read_orders(spark, f"{scratch_dir}/does-not-exist")
    with pytest.raises(AnalysisException):
        payments_feed.read_payments(spark, f"{scratch_dir}/does-not-exist")


def test_reader_options_sep_header_mode_recursive(spark, scratch_dir):
    # made-up order files for the test
    _write_gz(f"{scratch_dir}/top/pedidos-2025-03-14.csv.gz",
              ["a,p,1.00,2,2025-03-14 10:00:00,SP,1", 'b,"p, x",oops,1,2025-03-14 11:00:00,RJ,2'])
    _write_gz(f"{scratch_dir}/top/deeper/pedidos-2025-03-15.csv.gz", ["c,p,1.00,2,2025-03-15 10:00:00,SP,3"])
    rows = orders_feed.read_orders(spark, f"{scratch_dir}/top", sep=",", header=False).collect()
    assert sorted(r.id_pedido for r in rows) == ["a", "b", "c"]
    assert {r.id_pedido: r.produto for r in rows}["b"] == "p, x"
    flat = orders_feed.read_orders(spark, f"{scratch_dir}/top", sep=",", header=False, recursive=False).collect()
    assert sorted(r.id_pedido for r in flat) == ["a", "b"]
    dropped = orders_feed.read_orders(spark, f"{scratch_dir}/top", sep=",", header=False, mode="DROPMALFORMED")
    assert sorted(r.id_pedido for r in dropped.collect()) == ["a", "c"]
    with pytest.raises(Exception, match="bad_number"):
        orders_feed.read_orders(spark, f"{scratch_dir}/top", sep=",", header=False, mode="FAILFAST").collect()
    _write_gz(f"{scratch_dir}/pay/pagamentos-2025-03-14.json.gz", ['{"id_pedido": "a", "status": false}', "{oops"])
    assert payments_feed.read_payments(spark, f"{scratch_dir}/pay").count() == 2
    assert payments_feed.read_payments(spark, f"{scratch_dir}/pay", mode="DROPMALFORMED").count() == 1
    with pytest.raises(Exception, match="malformed"):
        payments_feed.read_payments(spark, f"{scratch_dir}/pay", mode="FAILFAST").collect()


@pytest.mark.parametrize("feed", ["pedidos", "pagamentos"])
def test_dated_ingest_matches_rules(spark, data_dir, feed):
    import re

    tables = f"{data_dir}/sf0.01"
    pattern = re.compile({"pedidos": r"pedidos-[0-9-]*\.csv\.gz", "pagamentos": r"pagamentos-[0-9-]*\.json\.gz"}[feed])
    if feed == "pedidos":
        lines = [ln for ln in _lines(read_order_lines(spark, tables)) if pattern.fullmatch(ln[0].rsplit("/", 1)[-1])]
        want = _norm(typed for typed, _, _ in feed_rules.order_rows(lines))
        got = _norm(tuple(r) for r in catalog.ingest_orders_dated(spark, tables).collect())
    else:
        lines = [ln for ln in _lines(read_payment_lines(spark, tables)) if pattern.fullmatch(ln[0].rsplit("/", 1)[-1])]
        want = _norm(row for row, _, _ in feed_rules.payment_rows(lines))
        got = _norm(tuple(r) for r in catalog.ingest_payments_dated(spark, tables).collect())
    assert got == want and sum(want.values()) > 0


def test_line_by_line_reading_numbers_lines_like_whole_files(spark, scratch_dir):
    from orderpay.sources.landed import read_landed_files

    # made-up files: gzip, plain with CRLF, an empty line, no final line break, an empty file
    _write_gz(f"{scratch_dir}/a/f1.csv.gz", [f"g{i};x" for i in range(500)])
    os.makedirs(f"{scratch_dir}/b", exist_ok=True)
    with open(f"{scratch_dir}/b/f2.csv", "w", newline="") as f:
        f.write("".join(f"p{i};{'y' * 40}\r\n" for i in range(3000)) + "\nlast")
    open(f"{scratch_dir}/b/empty.csv", "w").close()
    whole = read_landed_files(spark, scratch_dir).drop("arrived_at")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        by_line = read_landed_files(spark, scratch_dir, whole_files=False).drop("arrived_at")
        assert by_line.rdd.getNumPartitions() > 2
        assert whole.count() == 500 + 3002
        assert whole.exceptAll(by_line).count() == 0 and by_line.exceptAll(whole).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_scalar_in_a_text_field_keeps_its_json_text(spark):
    # made-up payment lines with numbers and booleans where text is expected
    texts = ['{"id_pedido": 5, "forma_pagamento": true, "status": false}', '{"id_pedido": 12.50}']
    lines = spark.createDataFrame([("p.json", i + 1, t) for i, t in enumerate(texts)],
                                  "file_path string, line_number bigint, line string")
    got = [(r.id_pedido, r.forma_pagamento) for r in payments_feed.parse_payment_lines(lines).collect()]
    assert sorted(got, key=str) == sorted([("5", "true"), ("12.50", None)], key=str)
    assert payments_feed.split_payment_lines(lines)[1].count() == 0
    want = [row[:2] for row, _, _ in feed_rules.payment_rows([("p.json", i + 1, t) for i, t in enumerate(texts)])]
    assert sorted(want, key=str) == sorted(got, key=str)

"""The file-to-file jobs: results, written order, replacement and failure behaviour."""

import datetime as dt
import glob
import gzip
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderpay import catalog
from orderpay.plans import jobs
from orderpay.sinks import current_version, publish_table, read_published
from orderpay.sources.tables import read_order_lines, read_payment_lines
from tests import feed_rules
from tests.compare import normalize

START, END = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)


def _lines(df):
    return [(r.file_path, r.line_number, r.line) for r in df.select("file_path", "line_number", "line").collect()]


def _python_report(spark, tables, flag_key="status_fraude"):
    orders = [t for t, _, _ in feed_rules.order_rows(_lines(read_order_lines(spark, tables)))]
    payments = [r for r, _, _ in feed_rules.payment_rows(_lines(read_payment_lines(spark, tables)), flag_key)]
    by_id = {}
    for p in payments:
        flag = p[5][0] if p[5] is not None else None
        if p[0] is not None and p[3] is False and flag is not True:
            by_id.setdefault(p[0], []).append(p[1])
    rows = []
    for o in orders:
        if o[0] is None or o[4] is None or not (START <= o[4] < END):
            continue
        total = o[2] * o[3] if o[2] is not None and o[3] is not None else None
        for method in by_id.get(o[0], []):
            rows.append((o[0], o[5], method, total, o[4]))
    return rows


def _sort_key(row):
    # NULLs first, then code-point order
    return tuple((v is not None, v) for v in (row[1], row[2], row[4], row[0]))


def _files_in_name_order(path):
    files = sorted(glob.glob(os.path.join(path, "**", "part-*.parquet"), recursive=True))
    rows = []
    for f in files:
        rows.extend(pq.read_table(f).to_pylist())
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("flag_key", ["status_fraude", "fraude"])
def test_report_job_matches_brute_force_and_is_sorted_by_file_name(spark, data_dir, scratch_dir, flag_key, scale):
    tables = f"{data_dir}/{scale}"
    out = os.path.join(scratch_dir, "report")
    jobs.run_report(spark, read_order_lines(spark, tables), read_payment_lines(spark, tables), out,
                    year=2025, tz="UTC", fraud_flag_key=flag_key)
    want = _python_report(spark, tables, flag_key)
    written = _files_in_name_order(out)
    got = [(r["id_pedido"], r["uf"], r["forma_pagamento"], r["valor_total"], r["data_criacao"]) for r in written]
    norm = lambda rows: Counter(tuple(normalize(v) for v in r) for r in rows)
    assert norm(got) == norm(want)
    keys = [_sort_key((r[0], r[1], r[2], r[3], r[4].replace(tzinfo=None) if r[4] else None)) for r in got]
    assert keys == sorted(keys)


def _stage_feeds(folder, orders, payments):
    header = "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente"
    os.makedirs(f"{folder}/pedidos/feed=000", exist_ok=True)
    os.makedirs(f"{folder}/pagamentos/feed=000", exist_ok=True)
    with gzip.open(f"{folder}/pedidos/feed=000/pedidos-2025-06-01.csv.gz", "wt") as f:
        f.write("\n".join([header, *orders]) + "\n")
    with gzip.open(f"{folder}/pagamentos/feed=000/pagamentos-2025-06-01.json.gz", "wt") as f:
        f.write("\n".join(payments) + "\n")


def _payment(order, status, flag="null"):
    return (f'{{"id_pedido": "{order}", "forma_pagamento": "PIX", "valor_pagamento": 20.0, "status": {status}, '
            f'"data_processamento": "2025-06-01 10:05:00", "avaliacao_fraude": {{"status_fraude": {flag}}}}}')


def test_report_job_from_files_rerun_replaces_and_missing_input_keeps_output(spark, scratch_dir):
    # made-up feed files for the test
    land = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    _stage_feeds(land, ["a;Mesa;10.00;2;2025-06-01 10:00:00;SP;1", "b;Cadeira;5.00;1;2025-06-01 11:00:00;RJ;2"],
                 [_payment("a", "false"), _payment("a", "false", "false"), _payment("b", "false")])
    jobs.run_report(spark, f"{land}/pedidos", f"{land}/pagamentos", out)
    first = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert [r[0] for r in first] == ["a", "a", "b"]
    assert str(first[0][3]) == "20.00"
    jobs.run_report(spark, f"{land}/pedidos", f"{land}/pagamentos", out, whole_files=False)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == first
    _stage_feeds(land, ["a;Mesa;10.00;2;2025-06-01 10:00:00;SP;1"], [_payment("a", "false", "true")])
    jobs.run_report(spark, f"{land}/pedidos", f"{land}/pagamentos", out)
    second = spark.read.parquet(out)
    assert second.count() == 0
    assert second.columns == ["id_pedido", "uf", "forma_pagamento", "valor_total", "data_criacao"]
    _stage_feeds(land, ["a;Mesa;10.00;2;2025-06-01 10:00:00;SP;1"], [_payment("a", "false")])
    jobs.run_report(spark, f"{land}/pedidos", f"{land}/pagamentos", out)
    before = sorted(os.listdir(out))
    with pytest.raises(AnalysisException):
        jobs.run_report(spark, f"{land}/missing", f"{land}/pagamentos", out)
    assert sorted(os.listdir(out)) == before
    assert spark.read.parquet(out).count() == 1


def test_rerun_with_cutoff_then_all_files_leaves_one_run(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = catalog.report_job_rerun(spark, tables)
    want = catalog.declined_legitimate_orders(spark, tables).limit(0)
    assert got.columns == want.columns
    full = catalog.report_job(spark, tables)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_report_by_year_folders_sorted_and_2025_equals_report(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.01"
    out = os.path.join(scratch_dir, "by_year")
    from orderpay.sources.tables import read_orders_table, read_payments_table

    jobs.write_report_by_year(read_orders_table(spark, tables), read_payments_table(spark, tables), out)
    years = sorted(d for d in os.listdir(out) if d.startswith("ano="))
    assert years
    for d in years:
        rows = _files_in_name_order(os.path.join(out, d))
        keys = [_sort_key((r["id_pedido"], r["uf"], r["forma_pagamento"], None,
                           r["data_criacao"].replace(tzinfo=None) if r["data_criacao"] else None)) for r in rows]
        assert keys == sorted(keys)
    in_2025 = spark.read.parquet(out).where("ano = 2025").drop("ano")
    report = catalog.declined_legitimate_orders(spark, tables)
    assert in_2025.exceptAll(report).count() == 0 and report.exceptAll(in_2025).count() == 0


def test_publish_keeps_previous_version_complete(spark, scratch_dir):
    base = os.path.join(scratch_dir, "published")
    first = publish_table(spark.range(3).toDF("n"), base)
    assert read_published(spark, base).count() == 3
    second = publish_table(spark.range(5).toDF("n"), base)
    assert current_version(spark, base) == os.path.basename(second)
    assert read_published(spark, base).count() == 5
    assert spark.read.parquet(first).count() == 3


@pytest.mark.parametrize("feed", ["orders", "payments"])
def test_validation_writes_every_data_line_to_one_table(spark, data_dir, scratch_dir, feed):
    tables = f"{data_dir}/odd"
    good, bad = os.path.join(scratch_dir, "good"), os.path.join(scratch_dir, "bad")
    if feed == "orders":
        lines = read_order_lines(spark, tables)
        jobs.validate_order_feed(spark, lines, good, bad)
        data_lines = len(list(feed_rules.order_rows(_lines(lines))))
        typed = catalog.ingest_orders(spark, tables)
    else:
        lines = read_payment_lines(spark, tables)
        jobs.validate_payment_feed(spark, lines, good, bad)
        data_lines = len(list(feed_rules.payment_rows(_lines(lines))))
        typed = catalog.ingest_payments(spark, tables)
    good_df, bad_df = spark.read.parquet(good), spark.read.parquet(bad)
    assert good_df.columns == typed.columns
    assert bad_df.columns == ["file_path", "line_number", "line", "reason"]
    assert good_df.count() + bad_df.count() == data_lines
    assert good_df.exceptAll(typed).count() == 0


def test_current_year_job_equals_current_year_report_over_the_feeds(spark, data_dir):
    from orderpay.plans.reports import declined_legitimate_report

    tables = f"{data_dir}/sf0.01"
    got = catalog.report_job_current_year(spark, tables)
    want = declined_legitimate_report(catalog.ingest_orders(spark, tables), catalog.ingest_payments(spark, tables),
                                      year=None, tz="UTC")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_report_run_reads_each_feed_once(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"

    def counted(lines, seen):
        def passed(line):
            seen.add(1)
            return line

        return lines.withColumn("line", F.udf(passed).asNondeterministic()("line"))

    feeds = [read_order_lines(spark, tables), read_payment_lines(spark, tables)]
    seen = [spark.sparkContext.accumulator(0) for _ in feeds]
    jobs.run_report(spark, *map(counted, feeds, seen), os.path.join(scratch_dir, "report"))
    assert all(0 < s.value <= f.count() for s, f in zip(seen, feeds, strict=True))

"""Physical plans: filters reach the scan, top-k avoids a full sort, no Python in the hot path."""

import re

import pytest

from orderpay import catalog


def _plan(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_report_pushes_filters_and_prunes_nested_fields(spark, data_dir, capsys):
    plan = _plan(catalog.declined_legitimate_orders(spark, f"{data_dir}/sf0.01"), capsys)
    assert "GreaterThanOrEqual(data_criacao,2025-01-01 00:00:00.0)" in plan
    assert "LessThan(data_criacao,2026-01-01 00:00:00.0)" in plan
    assert "Not(EqualTo(status,true))" in plan
    assert "Or(IsNull(avaliacao_fraude.status_fraude),Not(EqualTo(avaliacao_fraude.status_fraude,true)))" in plan
    assert "avaliacao_fraude:struct<status_fraude:boolean>" in plan
    assert "produto" not in plan and "score_fraude" not in plan


def test_hot_order_is_spread_over_several_join_tasks(spark, data_dir):
    from pyspark.sql import functions as F

    from orderpay.plans import reports
    from orderpay.sources.tables import read_orders_table, read_payments_table

    tables = f"{data_dir}/sf0.1"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        orders, payments = read_orders_table(spark, tables), read_payments_table(spark, tables)
        pairs = reports.declined_legitimate_pairs(orders, payments, 2025)
        sizes = sorted(r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect())
        tasks = [
            rows.select("id_pedido", F.spark_partition_id().alias("task")).distinct().groupBy("id_pedido").count().agg(F.max("count")).first()[0]
            for rows in (pairs, reports.declined_legitimate_report(orders, payments, 2025))
        ]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert min(tasks) > 1
    assert sizes[-1] < 3 * sizes[len(sizes) // 2]


def test_global_top_k_uses_take_ordered(spark, data_dir, capsys):
    plan = _plan(catalog.top_customers(spark, f"{data_dir}/sf0.01"), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_per_year_top_k_limits_before_the_shuffle(spark, data_dir, capsys):
    plan = _plan(catalog.top_customers_by_year(spark, f"{data_dir}/sf0.01"), capsys, "simple")
    assert plan.count("WindowGroupLimit") == 2


def test_decline_rate_pre_aggregates_payments(spark, data_dir, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(catalog.decline_rate_by_state(spark, f"{data_dir}/sf0.01"), capsys, "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # distinct (order, state) pairs, one exchange per side of the join, and the final aggregate
    assert plan.count("Exchange hashpartitioning") == 4
    assert "SortMergeJoin" in plan


def test_sample_does_not_shuffle_the_report_by_state(spark, data_dir, capsys):
    plan = _plan(catalog.sample_report_by_state(spark, f"{data_dir}/sf0.01"), capsys, "simple")
    # the one exchange is for ranking the rows next to the cut
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1


PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


WRITING = {"priced_orders_table", "dedup_payments", "declined_legitimate_all_years", "report_job",
           "report_job_rerun", "report_publish_atomic", "report_job_fraud_key", "report_job_current_year",
           "ingest_orders_quarantine", "ingest_payments_quarantine"}


@pytest.mark.parametrize("name", [n for n in catalog.reference_sql_names() if n not in WRITING])
def test_no_python_evaluation(spark, data_dir, capsys, name):
    plan = _plan(getattr(catalog, name)(spark, f"{data_dir}/sf0.01"), capsys, "simple")
    assert not PYTHON_NODES.search(plan)


@pytest.mark.parametrize("name", ["ingest_orders", "ingest_payments", "ingest_orders_quarantine",
                                  "ingest_payments_quarantine", "file_inventory"])
def test_feed_parsing_stays_in_the_jvm(spark, data_dir, capsys, name):
    plan = _plan(getattr(catalog, name)(spark, f"{data_dir}/sf0.01"), capsys, "simple")
    assert not PYTHON_NODES.search(plan)

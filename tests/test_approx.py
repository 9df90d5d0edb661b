"""Approximate summaries, the stratified sample and the fraud model against exact answers."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderpay import catalog
from orderpay.operators import sampling
from orderpay.operators.sampling import stratified_sample
from orderpay.plans import model
from orderpay.sources.tables import read_orders_table, read_payments_table

SCALES = ["sf0.01", "odd"]


def _by_key(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_customers_within_bound(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    est = _by_key(catalog.approx_distinct_customers_by_state(spark, tables), "uf", "customers_est")
    exact = _by_key(
        read_orders_table(spark, tables).groupBy("uf").agg(F.count_distinct("id_cliente").alias("n")), "uf", "n"
    )
    assert set(est) == set(exact)
    for uf, n in exact.items():
        if n < 50:
            assert est[uf] == n, uf
        else:
            assert abs(est[uf] - n) <= 0.05 * n, uf


def test_small_distinct_counts_are_exact(spark):
    df = spark.range(0, 2000).select((F.col("id") % 120).alias("g"), (F.col("id") % 7919).alias("v"))
    df = df.where(F.col("v") < F.col("g") * 3)
    from orderpay.operators.sketches import approx_distinct

    est = _by_key(approx_distinct(df, "g", "v", "e"), "g", "e")
    exact = _by_key(df.groupBy("g").agg(F.count_distinct("v").alias("n")), "g", "n")
    for g, n in exact.items():
        if n < 50:
            assert est[g] == n


@pytest.mark.parametrize("scale", SCALES)
def test_report_orders_estimate_within_bound(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    est = _by_key(catalog.approx_report_orders_by_state(spark, tables), "uf", "orders_est")
    report = catalog.declined_legitimate_orders(spark, tables)
    exact = _by_key(report.groupBy("uf").agg(F.count_distinct("id_pedido").alias("n")), "uf", "n")
    assert set(est) == set(exact)
    for uf, n in exact.items():
        assert est[uf] == n if n < 50 else abs(est[uf] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_error(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    got = {r.uf: r for r in catalog.approx_order_value_quantiles(spark, tables).collect()}
    orders = read_orders_table(spark, tables).where("valor_unitario IS NOT NULL AND quantidade IS NOT NULL")
    values = {}
    for r in orders.select("uf", (F.col("valor_unitario") * F.col("quantidade")).cast("double").alias("v")).collect():
        values.setdefault(r.uf, []).append(r.v)
    assert set(got) == set(values)
    for uf, vs in values.items():
        n = len(vs)
        assert got[uf].values_n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[uf], name)
            assert v in vs
            below = sum(1 for x in vs if x < v)
            at_or_below = sum(1 for x in vs if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (uf, name)


@pytest.mark.parametrize("scale", SCALES)
def test_hot_orders(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    payments = read_payments_table(spark, tables)
    n = payments.count()
    counts = _by_key(payments.where("id_pedido IS NOT NULL").groupBy("id_pedido").count(), "id_pedido", "count")
    got = {r.id_pedido: r for r in catalog.approx_hot_orders(spark, tables).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, r in got.items():
        assert abs(r.attempts_est - counts[key]) <= 0.05 * counts[key]
        assert r.share_est == pytest.approx(r.attempts_est / n)


def test_hot_orders_across_many_tasks(spark):
    # made-up ids: one key holds a third of the rows, spread over 16 tasks
    df = spark.range(0, 48_000, numPartitions=16).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 9000).cast("string"))).alias("id_pedido")
    )
    from orderpay.operators.sketches import heavy_hitters

    got = {r.key: r.estimate for r in heavy_hitters(df, "id_pedido").collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 16_000) <= 800


@pytest.mark.parametrize("scale", SCALES)
def test_sample_sizes_and_sub_multiset(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    sample = catalog.sample_report_by_state(spark, tables)
    report = catalog.declined_legitimate_orders(spark, tables)
    sizes = _by_key(report.groupBy("uf").count(), "uf", "count")
    got = _by_key(sample.groupBy("uf").count(), "uf", "count")
    assert got == {uf: math.ceil(0.01 * n) for uf, n in sizes.items()}
    assert sample.exceptAll(report).count() == 0
    again = catalog.sample_report_by_state(spark, tables)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, sample.collect()))


def test_sampler_is_roughly_uniform_and_exact(spark):
    # 400 groups that hold each of 10 values once; a 20% sample takes 2 of each group
    df = spark.range(0, 4000).select(F.floor(F.col("id") / 10).alias("g"), (F.col("id") % 10).alias("v"))
    drawn = stratified_sample(df, "g", 0.2, seed=7).collect()
    per_group = Counter(r.g for r in drawn)
    assert set(per_group.values()) == {2} and len(per_group) == 400
    per_value = Counter(r.v for r in drawn)
    assert all(50 <= per_value[v] <= 110 for v in range(10)), per_value


def test_sampler_takes_the_smallest_keys_however_many_groups(spark, monkeypatch):
    df = spark.range(0, 30_000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    keys = {}
    for r in df.select("g", "v", sampling.uniform_key([F.col("g"), F.col("v")], 5)).collect():
        keys.setdefault(r.g, []).append((r._u, r.v))
    want = sorted(v for rows in keys.values() for _, v in sorted(rows)[: math.ceil(0.03 * len(rows))])
    for most in (100_000, 0):
        monkeypatch.setattr(sampling, "MOST_BROADCAST_GROUPS", most)
        assert sorted(r.v for r in stratified_sample(df, "g", 0.03, seed=5).collect()) == want


def test_sampler_handles_null_group_and_large_fraction(spark):
    rows = [(None if i % 5 == 0 else f"g{i % 3}", i) for i in range(100)]
    df = spark.createDataFrame(rows, "g string, v int")
    drawn = stratified_sample(df, "g", 0.9, seed=1).collect()
    sizes = Counter(g for g, _ in rows)
    got = Counter(r.g for r in drawn)
    assert got == {g: math.ceil(0.9 * n) for g, n in sizes.items()}
    assert len({(r.g, r.v) for r in drawn}) == len(drawn)


def test_fraud_model_quality_and_output(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    payments = read_payments_table(spark, tables)
    result = model.fit_fraud_model(payments, seed=42)
    assert result.holdout_auc >= 0.85
    preds = result.predictions
    unassessed = payments.where("avaliacao_fraude.status_fraude IS NULL").count()
    assert preds.count() == unassessed
    assert preds.where("fraud_probability < 0 OR fraud_probability > 1 OR fraud_probability IS NULL").count() == 0
    again = model.fit_fraud_model(payments, seed=42)
    assert again.holdout_auc == pytest.approx(result.holdout_auc)


def test_saved_fraud_model_scores_later_payments(spark, data_dir, scratch_dir):
    path = f"{scratch_dir}/fraud-model"
    model.fit_fraud_model(read_payments_table(spark, f"{data_dir}/sf0.01"), seed=42, model_path=path)
    later = read_payments_table(spark, f"{data_dir}/sf0.001")
    scored = model.score_later_payments(path, later)
    assert scored.count() == later.where("avaliacao_fraude.status_fraude IS NULL").count()
    assert scored.where("fraud_probability BETWEEN 0 AND 1").count() == scored.count()


def test_group_of_only_null_customers_estimates_zero(spark):
    from orderpay.operators.sketches import approx_distinct

    df = spark.createDataFrame([("XX", None), ("XX", None), ("SP", 1), (None, 2)], "uf string, id_cliente bigint")
    assert _by_key(approx_distinct(df, "uf", "id_cliente", "e"), "uf", "e") == {"XX": 0.0, "SP": 1.0, None: 1.0}


def test_empty_text_counts_as_a_distinct_value(spark):
    from orderpay.operators.sketches import approx_distinct

    df = spark.createDataFrame([("g", ""), ("g", "a"), ("g", None), ("h", None)], "g string, v string")
    assert {r.g: r.n for r in approx_distinct(df, "g", "v", "n").collect()} == {"g": pytest.approx(2), "h": 0}

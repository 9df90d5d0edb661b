"""Questions about customers against plain loops. All rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from orderpay.operators.ranking import rank_score
from orderpay.operators.running import totals_before
from orderpay.plans import customers
from orderpay.schemas import ORDERS_DDL, PAYMENTS_DDL
from tests.test_payment_questions import at, attempt, order, rows, shuffles

SECOND = 1_000_000


def test_velocity_counts_the_spans_before_each_attempt(spark):
    start = at(3, 1, 10)
    spans = {"a": [0, 0, 3600, 3601, 86400, 86401, 200_000], "b": [1, 3600, 90_000], "other": [5], "of nobody": [2]}
    orders = [order("a", 1), order("a", 1, price="1.00"), order("b", 1), order("b", 2), order("other", 2), order("of nobody", None)]
    paid = [attempt(i, start + dt.timedelta(seconds=s), status=s % 2 == 0) for i, times in spans.items() for s in times]
    paid += [("a", "PIX", None, None, start, None), attempt("a", None), attempt(None, start)]
    got = customers.payment_velocity(spark.createDataFrame(orders, ORDERS_DDL), spark.createDataFrame(paid, PAYMENTS_DDL))

    owners = {"a": [1], "b": [1, 2], "other": [2]}
    each = [(c, p) for p in set(paid) if p[0] in owners and p[4] for c in owners[p[0]]]
    expected = []
    for customer, p in each:
        def before(hours):
            return [q for c, q in each if c == customer and p[4] - dt.timedelta(hours=hours) <= q[4] < p[4]]
        day = before(24)
        expected.append((p[0], customer, p[4].astimezone().replace(tzinfo=None), p[2], len(before(1)), len(day), sum(q[3] is False for q in day),
                         len({q[0] for q in day}), sum((q[2] or 0 for q in day), Decimal("0.00"))))
    assert rows(got) == sorted(expected, key=str)


def test_totals_before_equal_a_plain_sum_and_split_a_large_owner(spark):
    draw = random.Random(3)
    # Owner 0 holds most rows; times repeat and spread over many hours.
    made = [(0 if draw.random() < 0.8 else draw.randrange(4), draw.randrange(300) * 600 * SECOND, draw.randrange(-3, 9)) for _ in range(2000)]
    found = totals_before(spark.createDataFrame(made, "owner int, at long, n long"), "owner", "at", ["n"])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    expected = {(o, t): sum(n for p, s, n in made if p == o and s < t) for o, t, _ in made}
    assert {(r.owner, r["at"]): r.n for r in got} == expected and len(got) == len(expected)
    assert len({r.task for r in got if r.owner == 0}) > 2


def test_rank_scores_equal_a_plain_count(spark):
    draw = random.Random(4)
    cases = [[], [None], [None, None, 3], [7] * 9, [1] * 90 + [2, 3, None], list(range(5)), [draw.choice([None, 1, 1, draw.randrange(500)]) for _ in range(3000)]]
    for values in cases:
        df = spark.createDataFrame([(v,) for v in values], "v int")
        got = sorted(((r.v, r.score) for r in df.withColumn("score", rank_score(df, F.col("v"))).collect()), key=str)
        low = [-1 if v is None else v for v in values]
        below = {v: sum(w < v for w in low) for v in set(low)}
        assert got == sorted(((v, 1 + 5 * below[-1 if v is None else v] // len(values)) for v in values), key=str)


def test_products_share_orders_whatever_the_quantity(spark):
    made = [("1", "b "), ("1", " a"), ("1", "a"), ("2", "a"), ("2", "b"), ("2", "c"), ("3", "a"), ("4", "  "), ("5", None), (None, "a"), ("6", "A")]
    orders = spark.createDataFrame(made, "id_pedido string, produto string")
    assert rows(customers.products_bought_together(orders)) == [
        ("a", "b", 2, 3, 2, 2 * 4 / 6), ("a", "c", 1, 3, 1, 4 / 3), ("b", "c", 1, 2, 1, 4 / 2)]


def test_retention_follows_the_first_order(spark):
    orders = spark.createDataFrame([
        order("a", 1, at(1, 5)), order("b", 1, at(3)), order("c", 1, at(3, 9)), order("a2", 2, at(1, 5)), order("a1", 2, at(1, 5)),
        order("d", 3, at(1, 31, 23)), order("no time", 3, None), order("e", None, at(1))], ORDERS_DDL)
    paid = spark.createDataFrame([attempt("a"), attempt("a1"), attempt("a2", status=True), attempt("d", flag=True)], PAYMENTS_DDL)
    january = dt.date(2025, 1, 1)
    assert rows(customers.retention_by_first_outcome(orders, paid)) == sorted([
        (january, "declined_legitimate", 0, 2, 2, 1.0), (january, "declined_legitimate", 2, 2, 1, 0.5), (january, "declined_fraud", 0, 1, 1, 1.0)], key=str)


def test_purge_erases_only_orders_of_inactive_customers(spark, scratch_dir):
    old, new = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), at(6)
    orders = spark.createDataFrame([
        order("gone", 1, old), order("shared", 1, old), order("Shared ", 2, old), order("kept", 2, new), order("timeless", 3, None),
        order("gone", None, old), order("nobody", None, old), order(None, 1, old)], ORDERS_DDL)
    paid = spark.createDataFrame([attempt(i) for i in (" GONE", "gone", "shared", "kept", "kept", "timeless", "nobody", "unknown", None)], PAYMENTS_DDL)
    customers.purge_inactive_customers(orders, paid, f"{scratch_dir}/orders", f"{scratch_dir}/payments")
    left = sorted(str(r.id_pedido) for r in spark.read.parquet(f"{scratch_dir}/payments").collect())
    assert left == ["None", "kept", "kept", "nobody", "shared", "timeless", "unknown"]
    assert sorted(r.id_pedido for r in spark.read.parquet(f"{scratch_dir}/orders").collect()) == ["Shared ", "kept", "nobody", "timeless"]


def test_totals_before_shuffle_rows_once_for_each_use(spark, capsys):
    made = spark.createDataFrame([(1, 5 * SECOND, 2)], "owner int, at long, n long")
    totals_before(made, "owner", "at", ["n"]).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 4


def test_totals_before_deal_changes_once_for_hours_and_times(spark, capsys, scratch_dir):
    spark.range(50).selectExpr("id % 3 AS owner", "id * 900000000 AS at", "id AS n").write.parquet(f"{scratch_dir}/t")
    changes = spark.read.parquet(f"{scratch_dir}/t").selectExpr("owner", "inline(array(struct(at, n), struct(at + 5 AS at, -n AS n)))")
    assert shuffles(totals_before(changes, "owner", "at", ["n"]), capsys)[1] == 1


def test_totals_before_keep_columns_and_leave_out_rows_without_owner_or_time(spark):
    made = [(1, 5, "a", 2), (1, 5, None, 4), (1, 5, "a", 1), (1, 9, "b", 8), (1, 5 * SECOND * 3600, None, None), (None, 5, "a", 2), (1, None, "a", 2)]
    got = totals_before(spark.createDataFrame(made, "owner int, at long, name string, n long"), "owner", "at", ["n"], keep=["name"])
    assert rows(got) == sorted([(1, 5, "a", 0), (1, 5, None, 0), (1, 9, "b", 7), (1, 5 * SECOND * 3600, None, 15)], key=str)


def test_velocity_counts_an_order_once_however_soon_it_is_tried_again(spark):
    start, hours = at(3, 1, 10), [0, 1, 23, 24, 25, 47, 48, 72, 97]
    orders = spark.createDataFrame([order("a", 1), order("b", 1)], ORDERS_DDL)
    times = {"a": hours, "b": [0, 24, 30]}
    paid = [attempt(i, start + dt.timedelta(hours=h)) for i in times for h in times[i]]
    got = customers.payment_velocity(orders, spark.createDataFrame(paid + paid, PAYMENTS_DDL)).collect()
    expected = {(i, (start + dt.timedelta(hours=h)).astimezone().replace(tzinfo=None)): sum(any(h - 24 <= g < h for g in times[o]) for o in times) for i in times for h in times[i]}
    assert {(r.id_pedido, r.data_processamento): r.orders_24h for r in got} == expected and len(got) == len(expected)

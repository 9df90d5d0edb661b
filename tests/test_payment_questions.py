"""Hand-sized cases for questions about declines and what follows them. All rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from orderpay.operators.following import next_later
from orderpay.plans import payments, reports
from orderpay.schemas import ORDERS_DDL, PAYMENTS_DDL

UTC = dt.timezone.utc


def at(month, day=1, hour=0, minute=0):
    return dt.datetime(2025, month, day, hour, minute, tzinfo=UTC)


def order(id_, customer=1, when=at(1), price="5.00", quantity=1, uf="SP"):
    return (id_, "Copo", price and Decimal(price), quantity, when, uf, customer)


def attempt(id_, when=at(1), status=False, method="PIX", flag=None):
    return (id_, method, Decimal("5.00"), status, when, (flag, 0.5))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def shuffles(df, capsys):
    """How often a plan for large tables deals rows by hash, and how often it reads dealt rows again."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        df.sparkSession.conf.set(name, value)
    try:
        df.select("*").explain()
    finally:
        for name in settings:
            df.sparkSession.conf.unset(name)
    plan = capsys.readouterr().out
    return sum("Exchange hashpartitioning" in line and "Reused" not in line for line in plan.splitlines()), plan.count("ReusedExchange")


def naive(when):
    return when.astimezone().replace(tzinfo=None)


def test_repeat_declines_need_two_months_and_ignore_repeats(spark):
    orders = spark.createDataFrame(
        [order("a", 1), order("a", 1), order("b", 1), order("c", 2), order("d", None), order("e", 3)], ORDERS_DDL)
    paid = spark.createDataFrame([
        attempt("a", at(3)), attempt("a", at(3)), attempt("b", at(5, 9)), attempt("b", at(5, 2)),
        attempt("c", at(3)), attempt("c", at(3, 31, 23)), attempt("d", at(1)), attempt("d", at(2)),
        attempt("e", at(1)), attempt("e", at(2), flag=True), attempt("e", at(3), status=True), attempt("e", None),
    ], PAYMENTS_DDL)
    got = payments.repeat_declines_by_customer(orders, paid).collect()
    assert [(r.id_cliente, r.months, r.orders) for r in got] == [(1, 2, 2)]
    assert (got[0].first_declined, got[0].last_declined) == (naive(at(3)), naive(at(5, 9)))


def test_next_method_is_that_of_the_next_later_time(spark):
    paid = spark.createDataFrame([
        attempt("a", at(1, 1, 10)), attempt("a", at(1, 1, 10)),  # a repeated row is one decline
        attempt("a", at(1, 1, 10, 5), True, "BOLETO"), attempt("a", at(1, 1, 10, 5), None, None),  # two at one time
        attempt("a", at(1, 4, 7), True, "PIX"),  # not next after the first decline
        attempt("b", at(1)), attempt("b", at(2), False, "PIX", True), attempt("b", at(3), True, "PIX"),
    ], PAYMENTS_DDL)
    assert rows(payments.next_method_after_decline(paid)) == sorted([
        ("PIX", "BOLETO", 1, 1, 1, 1.0), ("PIX", None, 1, 0, 0, None), ("PIX", "PIX", 1, 1, 0, 0.0)], key=str)


def test_lost_sales_have_declines_and_no_approval(spark):
    orders = spark.createDataFrame([
        order("a"), order("a"), order("a", price="2.00"), order("b"), order("c", when=dt.datetime(2024, 12, 31, tzinfo=UTC)),
        order("d", quantity=None), order("e")], ORDERS_DDL)
    paid = spark.createDataFrame([
        attempt("a"), attempt("a"), attempt("b"), attempt("b", status=True), attempt("c"), attempt("d"), attempt("e", flag=True),
        attempt(None)], PAYMENTS_DDL)
    assert rows(payments.never_approved_legitimate(orders, paid)) == [("a", 2, Decimal("7.00")), ("d", 1, None)]


def test_summaries_count_report_rows_without_listing_them(spark):
    orders = spark.createDataFrame([order("a"), order("a", price="2.50"), order("b", uf=None, price=None)], ORDERS_DDL)
    paid = spark.createDataFrame([attempt("a"), attempt("a"), attempt("a", method="BOLETO"), attempt("b")], PAYMENTS_DDL)
    got = reports.report_by_state_method(reports.declined_legitimate_counts(orders, paid))
    assert rows(got) == sorted([
        ("SP", "PIX", 4, 1, Decimal("15.00")), ("SP", "BOLETO", 2, 1, Decimal("7.50")), (None, "PIX", 1, 1, None)], key=str)


def test_lost_sale_is_recovered_by_the_next_paid_order(spark):
    orders = spark.createDataFrame([
        order("lost", 1, at(3, 1, 9)), order("lost", 2, at(3, 1, 10)), order("lost", None, None),  # two customers share it
        order("same time", 1, at(3, 1, 9)), order("unpaid", 1, at(3, 1, 9, 30)),
        order("b", 1, at(4, 2)), order("a", 1, at(4, 2)), order("later", 1, at(4, 3)), order("no time", 2, None),
        order("lost too", 1, at(4, 2)), order("alone", 3, at(5)), order("of nobody", None, at(5)),
    ], ORDERS_DDL)
    paid = [attempt(i, status=True) for i in ("same time", "a", "a", "b", "later", "no time")]
    paid += [attempt(i) for i in ("lost", "lost", "lost too", "alone", "of nobody", "b")]
    got = payments.recovered_lost_sales(orders, spark.createDataFrame(paid, PAYMENTS_DDL)).collect()
    assert sorted((r.id_pedido, r.id_cliente, r.lost_at, r.recovered_by, r.recovered_at) for r in got) == [
        ("alone", 3, naive(at(5)), None, None),
        ("lost", 1, naive(at(3, 1, 9)), "a", naive(at(4, 2))),
        ("lost", 2, naive(at(3, 1, 9)), None, None),
        ("lost too", 1, naive(at(4, 2)), "later", naive(at(4, 3))),
    ]


def test_next_later_row_equals_a_plain_search_and_splits_a_large_owner(spark):
    draw = random.Random(6)
    # Owner 0 holds most rows; times repeat and lie both close together and hours apart.
    rows = [(0 if draw.random() < 0.8 else draw.randrange(5), draw.randrange(40) * draw.choice([1, 1700, 90_000]), f"v{draw.randrange(50)}") for _ in range(3000)]
    made = spark.createDataFrame([*rows, (None, 5, "x"), (1, None, "x")], "owner int, s long, value string")
    made = made.select("owner", F.timestamp_seconds("s").alias("time"), "value")
    events, candidates = made.where("value < 'v3'"), made.where("value >= 'v3'")
    found = next_later(events, candidates, "owner", "time", "value")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = found.select("owner", F.unix_seconds("time"), F.unix_seconds("next_time"), "next_value", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    later = {(o, s): min(((t, v) for p, t, v in rows if p == o and t > s and v >= "v3"), default=(None, None)) for o, s, v in rows if v < "v3"}
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == later and len(got) == len(later)
    assert len({r.task for r in got if r.owner == 0}) > 2


def test_next_later_keeps_columns_and_takes_a_condition(spark):
    made = [(1, 5, "a"), (1, 5, "b"), (1, 5, "b"), (1, 9000, "c"), (1, 9000, None), (2, 5, "a"), (None, 5, "x"), (1, None, "x")]
    made = spark.createDataFrame(made, "owner int, s long, value string").select("owner", F.timestamp_seconds("s").alias("time"), "value")
    for candidates in (made, F.lit(True)):
        found = next_later(made, candidates, "owner", "time", "value", keep=["value"])
        assert rows(found.select("owner", F.unix_seconds("time"), "value", F.unix_seconds("next_time"), "next_value")) == sorted([
            (1, 5, "a", 9000, None), (1, 5, "b", 9000, None), (1, 9000, "c", None, None), (1, 9000, None, None, None), (2, 5, "a", None, None)], key=str)


def test_recovery_searches_lost_and_paid_orders_in_one_pass(spark, capsys, scratch_dir):
    spark.createDataFrame([order("a")], ORDERS_DDL).write.parquet(f"{scratch_dir}/orders")
    spark.createDataFrame([attempt("a")], PAYMENTS_DDL).write.parquet(f"{scratch_dir}/payments")
    found = payments.recovered_lost_sales(spark.read.parquet(f"{scratch_dir}/orders"), spark.read.parquet(f"{scratch_dir}/payments"))
    assert sum(shuffles(found, capsys)) <= 9


def test_recovery_ignores_repeated_rows_and_rows_without_ids(spark):
    orders = [order("lost", 1, at(3)), order("lost", 1, at(2)), order("lost", 1, None), order("paid", 1, at(4)), order("paid", 1, at(5)), order(None, 1, at(4))]
    paid = [attempt("lost"), attempt("paid", status=True), attempt("paid"), attempt(None, status=True), attempt("lost", status=None)]
    got = payments.recovered_lost_sales(spark.createDataFrame(orders + orders, ORDERS_DDL), spark.createDataFrame(paid + paid, PAYMENTS_DDL))
    assert rows(got) == [("lost", 1, naive(at(2)), "paid", naive(at(4)))]
    empty = payments.recovered_lost_sales(spark.createDataFrame([], ORDERS_DDL), spark.createDataFrame([], PAYMENTS_DDL))
    assert rows(empty) == []


def test_next_method_equals_a_plain_search(spark):
    draw = random.Random(8)
    # Order 0 has most attempts; times repeat, within an hour and hours apart, and so do whole rows.
    made = [attempt(draw.choice(["0", "0", "0", "1", "2", None]), draw.choice([None, *[at(1) + dt.timedelta(minutes=m) for m in (0, 1, 7, 61, 62, 600, 3000)]]),
                    draw.choice([False, False, True, None]), draw.choice(["PIX", "pix ", None]), draw.choice([None, False, True])) for _ in range(150)]
    each = [p for p in set(made) if p[0] and p[4]]
    expected = {}
    for p in each:
        after = min((q[4] for q in each if q[0] == p[0] and q[4] > p[4]), default=None)
        for q in each:
            if p[3] is False and not p[5][0] and q[0] == p[0] and q[4] == after:
                expected.setdefault((p[1], q[1]), []).append(q[3])
    assert rows(payments.next_method_after_decline(spark.createDataFrame(made, PAYMENTS_DDL))) == sorted([
        (*methods, len(found), len(found) - found.count(None), found.count(True), found.count(True) / (len(found) - found.count(None)))
        for methods, found in expected.items()], key=str)
    assert rows(payments.next_method_after_decline(spark.createDataFrame([], PAYMENTS_DDL))) == []


def test_next_method_deals_whole_attempts_once(spark, capsys, scratch_dir):
    spark.createDataFrame([attempt("a")], PAYMENTS_DDL).write.parquet(f"{scratch_dir}/payments")
    dealt, again = shuffles(payments.next_method_after_decline(spark.read.parquet(f"{scratch_dir}/payments")), capsys)
    assert dealt <= 10 and again == 1

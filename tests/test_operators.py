"""Hand-sized cases for the operators: NULL handling, year bounds, repeats, ties and exact money.

All orders and payments here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderpay.operators import aggregates, filters, projections, ranking
from orderpay.plans import reports
from orderpay.schemas import ORDERS_DDL, PAYMENTS_DDL

UTC = dt.timezone.utc


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS_DDL)


def _payments(spark, rows):
    return spark.createDataFrame(rows, PAYMENTS_DDL)


def _order(id_="o1", price="10.00", qty=2, when=dt.datetime(2025, 6, 1, 12, 0, tzinfo=UTC), uf="SP", customer=1,
           product="Mesa"):
    return (id_, product, None if price is None else Decimal(price), qty, when, uf, customer)


def _payment(id_="o1", method="PIX", status=False, flag=False, score=0.1, struct=True,
             when=dt.datetime(2025, 6, 1, 12, 5, tzinfo=UTC)):
    return (id_, method, Decimal("20.00"), status, when, (flag, score) if struct else None)


def _report(spark, orders, payments, year=2025, tz="UTC"):
    return reports.declined_legitimate_report(_orders(spark, orders), _payments(spark, payments), year, tz)


@pytest.mark.parametrize("price,quantity,total", [
    ("0.07", 3, "0.21"),  # no binary fractions
    ("99999999.99", 500, "49999999995.00"),  # larger than the price column holds
    ("-12.34", 2, "-24.68"),  # a refund
    ("8.15", 0, "0.00"),
    ("8.15", None, None),
    (None, 7, None),
])
def test_order_total_is_exact(spark, price, quantity, total):
    df = projections.with_order_total(_orders(spark, [_order(price=price, qty=quantity)]))
    assert df.schema["valor_total"].dataType.simpleString() == "decimal(33,2)"
    assert df.first().valor_total == (None if total is None else Decimal(total))


def test_report_order_puts_nulls_first_and_compares_code_points(spark):
    """State, then method, then order time, then id, each ascending; lower case follows upper case."""
    noon, later = dt.datetime(2025, 8, 2, 12, tzinfo=UTC), dt.datetime(2025, 8, 2, 12, 0, 1, tzinfo=UTC)
    orders = [
        _order("z", when=noon, uf="AC"), _order("y", when=later, uf="AC"), _order("x", when=noon, uf="AC"),
        _order("w", when=noon, uf=None), _order("v", when=noon, uf="ac"), _order("u", when=noon, uf=" AC"),
    ]
    payments = [_payment(o[0]) for o in orders] + [_payment("y", method=None), _payment("y", method="BOLETO")]
    got = [(r.id_pedido, r.forma_pagamento) for r in _report(spark, orders, payments).collect()]
    assert got == [
        ("w", "PIX"), ("u", "PIX"), ("y", None), ("y", "BOLETO"), ("x", "PIX"), ("z", "PIX"), ("y", "PIX"), ("v", "PIX"),
    ]


@pytest.mark.parametrize("payment,expected", [
    (_payment(), 1),
    (_payment(status=True), 0),
    (_payment(status=None), 0),
    (_payment(flag=True), 0),
    (_payment(flag=None), 1),
    (_payment(struct=False), 1),
    (_payment(when=dt.datetime(2026, 2, 1, tzinfo=UTC)), 1),
])
def test_payment_status_and_flag_rules(spark, payment, expected):
    assert _report(spark, [_order()], [payment]).count() == expected


@pytest.mark.parametrize("when,expected", [
    (dt.datetime(2025, 1, 1, 0, 0, tzinfo=UTC), 1),
    (dt.datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=UTC), 1),
    (dt.datetime(2026, 1, 1, 0, 0, tzinfo=UTC), 0),
    (dt.datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=UTC), 0),
    (None, 0),
])
def test_year_bounds(spark, when, expected):
    assert _report(spark, [_order(when=when)], [_payment()]).count() == expected


def test_year_follows_the_given_zone(spark):
    when = dt.datetime(2026, 1, 1, 2, 30, tzinfo=UTC)  # 2025-12-31 23:30 at -03:00
    assert _report(spark, [_order(when=when)], [_payment()], tz="UTC").count() == 0
    assert _report(spark, [_order(when=when)], [_payment()], tz="America/Sao_Paulo").count() == 1


def test_current_year_uses_the_clock(spark):
    now = dt.datetime.now(UTC)
    this_year = dt.datetime(now.year, 1, 1, 0, 0, tzinfo=UTC)
    last_year = dt.datetime(now.year - 1, 6, 1, tzinfo=UTC)
    orders = [_order("a", when=this_year), _order("b", when=last_year)]
    got = _report(spark, orders, [_payment("a"), _payment("b")], year=None)
    assert [r.id_pedido for r in got.collect()] == ["a"]


def test_repeats_multiply_and_later_approval_does_not_remove(spark):
    payments = [_payment(), _payment(), _payment(status=True)]
    rows = _report(spark, [_order()], payments).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    two_products = [_order(product="Mesa"), _order(product="Cadeira", price="3.00")]
    assert _report(spark, two_products, [_payment()]).count() == 2


@pytest.mark.parametrize("order_id,payment_id", [("o1", "o2"), (None, None), ("o1", "O1"), ("o1", "o1 ")])
def test_unmatched_keys_give_no_rows(spark, order_id, payment_id):
    assert _report(spark, [_order(order_id)], [_payment(payment_id)]).count() == 0


def test_null_state_sorts_first_and_ties_follow_id(spark):
    orders = [_order("b", uf="SP"), _order("a", uf="SP"), _order("c", uf=None)]
    payments = [_payment("a"), _payment("b"), _payment("c")]
    got = [(r.uf, r.id_pedido) for r in _report(spark, orders, payments).collect()]
    assert got == [(None, "c"), ("SP", "a"), ("SP", "b")]


def test_filters_keep_null_apart(spark):
    p = _payments(spark, [_payment("a"), _payment("b", status=None), _payment("c", flag=None),
                          _payment("d", struct=False), _payment("e", flag=True)])
    assert sorted(r.id_pedido for r in filters.declined_payments(p).collect()) == ["a", "c", "d", "e"]
    assert sorted(r.id_pedido for r in filters.not_fraudulent(p).collect()) == ["a", "b", "c", "d"]
    lifted = projections.with_fraud_flag(p)
    assert {r.id_pedido: r.status_fraude for r in lifted.collect()} == {
        "a": False, "b": False, "c": None, "d": None, "e": True}
    pairs = {tuple(r) for r in aggregates.status_pairs(p).collect()}
    assert pairs == {(False, False), (None, False), (False, None), (False, True)}


def test_report_columns_keep_the_order_value(spark):
    joined = spark.createDataFrame([("o1", "SP", "PIX", Decimal("20.00"), None, Decimal("5.00"))],
                                   "id_pedido string, uf string, forma_pagamento string, valor_total decimal(33,2), "
                                   "data_criacao timestamp, valor_pagamento decimal(12,2)")
    out = projections.report_columns(joined)
    assert out.columns == ["id_pedido", "uf", "forma_pagamento", "valor_total", "data_criacao"]
    assert out.first().valor_total == Decimal("20.00")


def test_top_k_cuts_ties_by_lowest_id_and_ranks_null_last(spark):
    rows = [_order(f"o{i}", "10.00", 1, customer=100 - i) for i in range(11)]
    rows += [_order("n1", "99.00", 1, customer=None), _order("z", None, 1, customer=7)]
    spend = aggregates.customer_spend(_orders(spark, rows))
    assert {r.id_cliente: r.valor_total for r in spend.collect()}[7] is None
    top = ranking.top_k(spend, k=10).collect()
    assert top[0].id_cliente is None and top[0].valor_total == Decimal("99.00")
    assert [r.id_cliente for r in top[1:]] == list(range(90, 99))
    everyone = ranking.top_k(spend, k=20).collect()
    assert everyone[-1].id_cliente == 7 and everyone[-1].valor_total is None


def test_top_k_per_group(spark):
    df = spark.createDataFrame([(2025, i, Decimal(i)) for i in range(15)] + [(2024, 1, Decimal(5))],
                               "ano int, id_cliente bigint, valor_total decimal(38,2)")
    got = ranking.top_k_per_group(df, "ano", k=3).orderBy("ano", "rank").collect()
    assert [(r.ano, r.id_cliente, r.rank) for r in got] == [(2024, 1, 1), (2025, 14, 1), (2025, 13, 2), (2025, 12, 3)]


def test_session_zone_does_not_change_calendar_answers(spark):
    orders = _orders(spark, [_order(when=dt.datetime(2026, 1, 1, 1, 0, tzinfo=UTC))])
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = aggregates.spend_by_state_year(orders, "UTC").collect()
        in_year = filters.created_in_year(orders, 2026, "UTC").count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0].ano == 2026 and in_year == 1


def test_null_profile_counts_nested_fields(spark):
    from orderpay.operators.quality import null_profile

    p = _payments(spark, [_payment(struct=False), _payment(flag=None), _payment()])
    got = {r.column_name: r.nulls for r in null_profile(p, nested=True).collect()}
    assert got["avaliacao_fraude"] == 1 and got["avaliacao_fraude.status_fraude"] == 2
    assert got["avaliacao_fraude.score_fraude"] == 1 and got["id_pedido"] == 0


def test_duplicate_rows_tell_null_struct_from_struct_of_nulls(spark):
    from orderpay.operators.quality import duplicate_rows

    rows = [_payment(struct=False), _payment(struct=False), ("o1", "PIX", Decimal("20.00"), False,
                                                              dt.datetime(2025, 6, 1, 12, 5, tzinfo=UTC), (None, None))]
    got = duplicate_rows(_payments(spark, rows)).collect()
    assert len(got) == 1 and got[0].copies == 2 and got[0].avaliacao_fraude is None


def test_invalid_orders_lists_every_broken_rule(spark):
    from orderpay.operators.quality import order_rule_violations

    rows = [_order(None, "0.00", None, None, " sp", None), _order("ok")]
    got = order_rule_violations(_orders(spark, rows)).collect()
    assert len(got) == 1
    assert got[0].reasons == ["missing_id", "bad_uf", "bad_price", "bad_quantity", "missing_time", "missing_customer"]


def test_month_and_day_helpers_in_utc(spark):
    from orderpay.functions.columns import calendar_date, month_start

    df = spark.createDataFrame([(dt.datetime(2025, 3, 31, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-3))),)],
                               "t timestamp")
    row = df.select(month_start("t").alias("m"), calendar_date("t").alias("d")).first()
    assert row.m == dt.date(2025, 4, 1) and row.d == dt.date(2025, 4, 1)
    assert df.select(F.year("t")).first()[0] == 2025

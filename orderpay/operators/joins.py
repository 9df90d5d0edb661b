"""Joins between orders and payments.

Orders and payments relate only through ``id_pedido``, and nothing enforces
uniqueness or referential integrity. Both sides grow with the data, so no
join here carries a broadcast hint: Spark picks a broadcast join only when its
measured size of a side is under ``spark.sql.autoBroadcastJoinThreshold``.

One order can hold a large share of all payment attempts. Joins that pair
payment rows with order rows go through :func:`orderpay.operators.skew.salted_join`,
which spreads such an order over several tasks. Where a question needs only
per-order facts, the payments are aggregated per order first, so a hot order
is one row before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpay.operators.filters import with_id
from orderpay.operators.skew import salted_join


def join_payments(orders: DataFrame, payments: DataFrame, salt_from: list | None = None) -> DataFrame:
    """Pair order rows with payment rows on exactly equal ``id_pedido``.

    NULL ids never match; repeated keys on either side multiply rows. The
    result keeps one ``id_pedido`` column, the order columns, the payment
    columns and ``_salt`` (see :mod:`orderpay.operators.skew`). ``salt_from``
    names the payment columns hashed into a hot order's salt (all by default).
    """
    return salted_join(with_id(orders), with_id(payments), "id_pedido", salt_from=salt_from)


def order_ids(orders: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids (a partial aggregate dedups per task first)."""
    return with_id(orders).select("id_pedido").distinct()


def payments_without_order(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows with a non-NULL id that equals no order id exactly (hot orders salted)."""
    return salted_join(order_ids(orders), with_id(payments), "id_pedido", how="large_anti")


def orders_without_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order rows with a non-NULL id that equals no payment's id exactly."""
    return with_id(orders).join(order_ids(payments), "id_pedido", "left_anti")


def order_attributes(orders: DataFrame, attribute: str) -> DataFrame:
    """Distinct ``(id_pedido, attribute)`` pairs of the orders with an id (NULL kept as a value)."""
    return with_id(orders).select("id_pedido", attribute).distinct()


def order_value() -> Column:
    """Exact value of an order over its rows, to be used in a group of distinct ones; NULL if any factor is."""
    total = F.col("valor_unitario") * F.col("quantidade")
    return F.when(F.count_if(total.isNull()) == 0, F.sum(total)).cast("decimal(38,2)")


def order_value_per_id(orders: DataFrame) -> DataFrame:
    """Exact value per order id over its distinct rows (exact repeats count once).

    NULL when any distinct row of the order has a NULL factor.
    """
    return with_id(orders).distinct().groupBy("id_pedido").agg(order_value().alias("order_value"))

"""Payment-level analyses: outcomes over time, lost sales and mismatches.

Joins between payments and order attributes use the distinct
``(id_pedido, attribute)`` pairs of the orders, so multi-product orders and
re-delivered rows never multiply a payment. Where only per-order counts are
needed, payments are aggregated per order before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpay.functions.columns import (
    calendar_year,
    declined,
    fraud_flag,
    fraud_score,
    method_key,
    month_start,
    normalized_id,
    not_flagged,
    order_total,
    year_range,
)
from orderpay.operators.aggregates import payment_outcomes_per_order
from orderpay.operators.filters import with_id
from orderpay.operators.following import next_later
from orderpay.operators.joins import (
    join_payments,
    order_attributes,
    order_ids,
    order_value,
    order_value_per_id,
    payments_without_order,
)
from orderpay.operators.skew import salted_join
from orderpay.schemas import ORDER_COLUMNS
from orderpay.storage import written_once


def decline_rate_by_state(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of payment attempts declined, per state of the order (as given)."""
    outcomes = payment_outcomes_per_order(payments)
    return (
        order_attributes(orders, "uf")
        .join(outcomes, "id_pedido")
        .groupBy("uf")
        .agg(
            F.sum("attempts").cast("bigint").alias("attempts"),
            F.sum("declined").cast("bigint").alias("declined"),
        )
        .withColumn(
            "decline_rate",
            F.when(F.col("attempts") > 0, F.col("declined") / F.col("attempts")),
        )
    )


def paid_after_decline(payments: DataFrame) -> DataFrame:
    """Orders declined and later approved: first decline and first approval after it."""
    timed = with_id(payments).where(F.col("data_processamento").isNotNull())
    first_declined = (
        timed.where(declined())
        .groupBy("id_pedido")
        .agg(F.min("data_processamento").alias("first_declined"))
    )
    approvals = timed.where(F.col("status")).select(
        "id_pedido", F.col("data_processamento").alias("approved_at")
    )
    return (
        salted_join(first_declined, approvals, "id_pedido")
        .where(F.col("approved_at") > F.col("first_declined"))
        .groupBy("id_pedido")
        .agg(
            F.min("first_declined").alias("first_declined"),
            F.min("approved_at").alias("approved_after"),
        )
    )


def never_approved_legitimate(
    orders: DataFrame, payments: DataFrame, year: int = 2025, tz: str = "UTC"
) -> DataFrame:
    """Lost sales: report orders of ``year`` with no approved payment at all.

    One aggregate per order id over the payments finds the candidates, and
    only their order rows are compared and priced.
    """
    attempts = with_id(payments).groupBy("id_pedido").agg(
        F.count_if(declined() & not_flagged()).alias("declined_attempts"),
        F.count_if(F.col("status")).alias("approved"),
    )
    lost = attempts.where("declined_attempts > 0 AND approved = 0").drop("approved")
    theirs = with_id(orders).join(lost, "id_pedido")
    in_year = F.count_if(year_range("data_criacao", year, tz)) > 0
    priced = theirs.distinct().groupBy("id_pedido", "declined_attempts").agg(order_value().alias("order_value"), in_year.alias("_in_year"))
    return priced.where("_in_year").drop("_in_year")


def recovered_lost_sales(orders: DataFrame, payments: DataFrame, year: int = 2025, tz: str = "UTC") -> DataFrame:
    """For every lost sale of ``year`` and its customer, that customer's next paid order of any year.

    A lost sale without a later paid order has NULLs there. An order's time
    is its earliest one, and an order with rows of several customers counts
    for each of them.
    """
    times = with_id(orders).groupBy("id_pedido").agg(F.min("data_criacao").alias("time"))
    owned = order_attributes(orders.where("id_cliente IS NOT NULL"), "id_cliente").join(times, "id_pedido")
    # One row in the year makes a lost sale one of that year, and only its id is used: other rows, prices and
    # quantities stay behind. The few lost sales are written, so that the joins below don't hold what finds them.
    unpriced = orders.where(year_range("data_criacao", year, tz)).select(
        "id_pedido", "data_criacao", F.lit(None).cast("decimal(12,2)").alias("valor_unitario"), F.lit(None).cast("bigint").alias("quantidade")
    )
    lost = written_once(never_approved_legitimate(unpriced, payments, year, tz).select("id_pedido"), "lost-sales").withColumn("lost", F.lit(True))
    paid = order_ids(payments.where("status")).withColumn("paid", F.lit(True))
    ended = owned.join(paid, "id_pedido", "left").join(lost, "id_pedido", "left").where("lost OR paid")
    later = next_later(ended, F.col("paid"), by="id_cliente", time="time", value="id_pedido", keep=["id_pedido", "lost"])
    return later.where("lost").select(
        "id_pedido", "id_cliente", F.col("time").alias("lost_at"),
        F.col("next_id_pedido").alias("recovered_by"), F.col("next_time").alias("recovered_at"),
    )


def repeat_declines_by_customer(orders: DataFrame, payments: DataFrame, tz: str = "UTC") -> DataFrame:
    """Customers whose orders were declined without a fraud flag in two or more distinct months.

    Declines of an order are first reduced to one row a month, so repeats
    change nothing and a burst of attempts stays small.
    """
    timed = with_id(payments).where(declined() & not_flagged() & F.col("data_processamento").isNotNull())
    monthly = timed.groupBy("id_pedido", month_start("data_processamento", tz).alias("month")).agg(
        F.min("data_processamento").alias("first"), F.max("data_processamento").alias("last")
    )
    owners = with_id(orders).where("id_cliente IS NOT NULL").select("id_pedido", "id_cliente").distinct()
    return (
        monthly.join(owners, "id_pedido")
        .groupBy("id_cliente")
        .agg(
            F.count_distinct("month").alias("months"),
            F.count_distinct("id_pedido").alias("orders"),
            F.min("first").alias("first_declined"),
            F.max("last").alias("last_declined"),
        )
        .where("months >= 2")
    )


def next_method_after_decline(payments: DataFrame) -> DataFrame:
    """How often each payment method follows an unflagged decline on the same order, and is approved.

    The next attempts are those at the earliest later time. An order may
    have very many attempts, so times are put in order hour by hour; the last
    time of an hour is followed by the first of the next hour that has any.
    """
    # Each time has an hour; said here, it holds for every use of these rows, so that Spark shuffles them once for all.
    hour = F.date_trunc("hour", "data_processamento")
    each = with_id(payments).where(F.col("data_processamento").isNotNull() & hour.isNotNull()).distinct()
    each = each.withColumn("hour", hour).withColumnRenamed("data_processamento", "time")
    hours = each.groupBy("id_pedido", "hour").agg(F.min("time").alias("first"))
    hours = hours.withColumn("then", F.lead("first").over(Window.partitionBy("id_pedido").orderBy("hour"))).drop("first")

    # Counted from the end of the hour, so that each row is read once.
    later = Window.partitionBy("id_pedido", "hour").orderBy(F.unix_micros("time").desc()).rangeBetween(Window.unboundedPreceding, -1)
    timed = each.select("id_pedido", "hour", "time", F.col("forma_pagamento").alias("declined_method"), (declined() & not_flagged()).alias("failed"))
    failed = timed.withColumn("within", F.min("time").over(later)).where("failed").join(hours, ["id_pedido", "hour"])
    failed = failed.withColumn("next_time", F.coalesce("within", "then")).where("next_time IS NOT NULL")
    declines = failed.groupBy("id_pedido", "next_time", "declined_method").agg(F.count(F.lit(1)).alias("declines"))

    attempts = each.select("id_pedido", F.col("time").alias("next_time"), F.col("forma_pagamento").alias("next_method"), "status")
    n = F.col("declines")
    sums = declines.join(attempts, ["id_pedido", "next_time"]).groupBy("declined_method", "next_method").agg(
        F.sum(n).alias("pairs"),
        F.sum(F.when(F.col("status").isNotNull(), n).otherwise(0)).alias("decided"),
        F.sum(F.when(F.col("status"), n).otherwise(0)).alias("approved"),
    )
    return sums.withColumn("approval_rate", F.try_divide(F.col("approved").cast("double"), F.col("decided")))


def _timed_pairs(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments paired once with each distinct non-NULL creation time of their order."""
    created = order_attributes(orders.where(F.col("data_criacao").isNotNull()), "data_criacao")
    return salted_join(created, with_id(payments), "id_pedido")


def processing_lag_by_method(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Seconds from order creation to payment processing, per method (as given)."""
    lag = (
        F.unix_micros(F.col("data_processamento")) - F.unix_micros(F.col("data_criacao"))
    ) / F.lit(1_000_000.0)
    pairs = _timed_pairs(orders, payments).where(F.col("data_processamento").isNotNull())
    return (
        pairs.select("forma_pagamento", lag.alias("lag"))
        .groupBy("forma_pagamento")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.avg("lag").alias("avg_lag_s"),
            F.min("lag").alias("min_lag_s"),
            F.max("lag").alias("max_lag_s"),
            F.count_if(F.col("lag") < 0).alias("early"),
        )
    )


def late_payments(orders: DataFrame, payments: DataFrame, tz: str = "UTC") -> DataFrame:
    """Attempts processed in a later calendar year than their order was created."""
    return (
        _timed_pairs(orders, payments)
        .where(calendar_year("data_processamento", tz) > calendar_year("data_criacao", tz))
        .select("id_pedido", "data_criacao", "forma_pagamento", "status", "data_processamento")
    )


def amount_mismatch(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Approved payments whose amount differs from the value of the order they pay."""
    approved = with_id(payments).where(
        F.col("status") & F.col("valor_pagamento").isNotNull()
    ).select("id_pedido", "valor_pagamento")
    values = order_value_per_id(orders).where(F.col("order_value").isNotNull())
    return (
        salted_join(values, approved, "id_pedido")
        .where(F.col("order_value") != F.col("valor_pagamento"))
        .select(
            "id_pedido",
            "valor_pagamento",
            "order_value",
            (F.col("order_value") - F.col("valor_pagamento")).cast("decimal(38,2)").alias("difference"),
        )
    )


def refunds_due(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders for which more was approved than they cost, with the amount to pay back; repeated rows count once."""
    charges = with_id(payments).where(F.col("status") & F.col("valor_pagamento").isNotNull()).distinct()
    charged = charges.groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("valor_pagamento").cast("decimal(38,2)").alias("charged")
    )
    due = (F.col("charged") - F.col("order_value")).cast("decimal(38,2)")
    owed = order_value_per_id(orders).join(charged, "id_pedido").where(F.col("charged") > F.col("order_value"))
    return owed.select("id_pedido", "order_value", "charges", "charged", due.alias("refund_due"))


def key_case_mismatch(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments matching an order only after trimming white space and ignoring case."""
    ids = order_ids(orders)
    unmatched = payments_without_order(payments.select("id_pedido", "status"), orders).select(
        F.col("id_pedido").alias("payment_id"), "status", normalized_id("id_pedido").alias("_key")
    )
    known = ids.select(F.col("id_pedido").alias("order_id"), normalized_id("id_pedido").alias("_key"))
    return salted_join(known, unmatched, "_key").select("payment_id", "order_id", "status")


def orders_with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order row paired with every payment attempt of the same order (exact id)."""
    flat = payments.select(
        "id_pedido",
        "forma_pagamento",
        "valor_pagamento",
        "status",
        "data_processamento",
        fraud_flag().alias("status_fraude"),
        fraud_score().alias("score_fraude"),
    )
    priced = orders.withColumn("valor_total", order_total())
    return join_payments(priced, flat).select(
        *ORDER_COLUMNS,
        "valor_total",
        "forma_pagamento",
        "valor_pagamento",
        "status",
        "data_processamento",
        "status_fraude",
        "score_fraude",
    )


def orders_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order ids with no payment attempt: row count and earliest creation time."""
    per_order = (
        with_id(orders)
        .groupBy("id_pedido")
        .agg(F.count(F.lit(1)).alias("order_rows"), F.min("data_criacao").alias("data_criacao"))
    )
    return per_order.join(order_ids(payments), "id_pedido", "left_anti")


def payment_method_variants(payments: DataFrame) -> DataFrame:
    """Every raw spelling of the payment method, the canonical method it folds to, and its payments."""
    return (
        payments.groupBy("forma_pagamento")
        .agg(F.count(F.lit(1)).alias("payments"))
        .select("forma_pagamento", method_key().alias("method_key"), "payments")
    )


def card_attempt_bursts(payments: DataFrame, min_declines: int = 5, width: str = "1 hour") -> DataFrame:
    """Orders with at least ``min_declines`` declined card attempts within one UTC clock hour.

    Many declined card attempts on one order in a short time is the pattern of
    card testing. Windows are aligned to the epoch, so they are UTC hours
    whatever the session time zone.
    """
    card = with_id(payments).where(
        declined() & (method_key() == F.lit("CARTAO_CREDITO")) & F.col("data_processamento").isNotNull()
    )
    return (
        card.groupBy("id_pedido", F.window("data_processamento", width).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("declined_attempts"),
            F.count_if(fraud_flag()).alias("flagged"),
            F.min("data_processamento").alias("first_attempt"),
            F.max("data_processamento").alias("last_attempt"),
        )
        .where(F.col("declined_attempts") >= min_declines)
        .select(
            "id_pedido",
            F.col("w.start").alias("hour_start"),
            "declined_attempts",
            "flagged",
            "first_attempt",
            "last_attempt",
        )
    )


def approval_rate_by_month(payments: DataFrame, tz: str = "UTC") -> DataFrame:
    """Share of payment attempts approved per calendar month of processing and canonical method.

    Attempts with a NULL status or NULL processing time are left out; the
    method is folded with :func:`orderpay.functions.columns.method_key`.
    """
    decided = payments.where(F.col("status").isNotNull() & F.col("data_processamento").isNotNull())
    return (
        decided.select(
            month_start("data_processamento", tz).alias("mes"),
            method_key().alias("method_key"),
            F.col("status"),
        )
        .groupBy("mes", "method_key")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status")).alias("approved"))
        .withColumn("approval_rate", F.col("approved") / F.col("attempts"))
    )

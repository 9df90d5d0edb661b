"""Grouped aggregates over orders and payments.

Every aggregate here is algebraic (count, sum, min, max), so Spark runs it as a
partial aggregate in each task followed by a final one after the shuffle: a
hot customer or a hot order reaches the exchange as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpay.functions.columns import calendar_year, declined, fraud_flag, fraud_score, order_total
from orderpay.operators.filters import with_id


def _sum_total(alias: str = "valor_total") -> Column:
    return F.sum(order_total()).cast("decimal(38,2)").alias(alias)


def customer_spend(orders: DataFrame, by: tuple[Column, ...] = ()) -> DataFrame:
    """Total order value per customer (within the ``by`` groups) over all given rows.

    Paid or not, every row counts; rows with a NULL factor are skipped and a
    customer with no complete row gets NULL. A NULL customer is a group of its own.
    """
    return orders.groupBy(*by, "id_cliente").agg(_sum_total())


def spend_by_state_year(orders: DataFrame, tz: str = "UTC") -> DataFrame:
    """Order rows and exact value per state (as given) and calendar year of creation."""
    return (
        orders.withColumn("ano", calendar_year("data_criacao", tz))
        .groupBy("uf", "ano")
        .agg(F.count(F.lit(1)).alias("order_rows"), _sum_total())
    )


def status_pairs(payments: DataFrame) -> DataFrame:
    """Each ``(status, status_fraude)`` pair once; NULL is kept apart from false."""
    return payments.select("status", fraud_flag().alias("status_fraude")).distinct()


def status_pair_counts(payments: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Payments per ``by`` columns, status and fraud flag, repeats counted."""
    return (
        payments.select(*by, "status", fraud_flag().alias("status_fraude"))
        .groupBy(*by, "status", "status_fraude")
        .agg(F.count(F.lit(1)).alias("payments"))
    )


def sort_status_pairs(df: DataFrame, lead: tuple[str, ...] = ()) -> DataFrame:
    """Order by the leading columns, then status and flag, each as NULL, false, true."""
    keys = [F.col(c).asc_nulls_first() for c in (*lead, "status", "status_fraude")]
    return df.orderBy(*keys)


def fraud_rate_by_method(payments: DataFrame) -> DataFrame:
    """Assessed, flagged and unassessed payments and the flag rate per method as given."""
    flag = fraud_flag()
    assessed = F.count(flag)
    flagged = F.count_if(flag)
    return (
        payments.groupBy("forma_pagamento")
        .agg(
            assessed.alias("assessed"),
            flagged.alias("flagged"),
            F.count_if(flag.isNull()).alias("unassessed"),
        )
        .withColumn(
            "fraud_rate",
            F.when(F.col("assessed") > 0, F.col("flagged") / F.col("assessed")),
        )
        .select("forma_pagamento", "assessed", "flagged", "unassessed", "fraud_rate")
    )


def attempts_per_order(payments: DataFrame) -> DataFrame:
    """Attempts by outcome and first/last processing time per payment order id (exact text)."""
    status = F.col("status")
    return (
        with_id(payments)
        .groupBy("id_pedido")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(status == F.lit(False)).alias("declined"),
            F.count_if(status).alias("approved"),
            F.count_if(status.isNull()).alias("unknown"),
            F.min("data_processamento").alias("first_processed"),
            F.max("data_processamento").alias("last_processed"),
        )
    )


def fraud_score_calibration(payments: DataFrame, width: float = 0.1) -> DataFrame:
    """Flag rate per score band of the given width; a score of exactly 1 joins the top band."""
    bands = int(round(1 / width))
    score = fraud_score()
    flag = fraud_flag()
    scored = payments.where(flag.isNotNull() & score.between(0.0, 1.0)).select(
        F.least(F.floor(score * bands), F.lit(bands - 1)).cast("int").alias("band"),
        flag.alias("flag"),
        score.alias("score"),
    )
    return (
        scored.groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("assessed"),
            F.count_if("flag").alias("flagged"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .select(
            "band",
            "assessed",
            "flagged",
            (F.col("flagged") / F.col("assessed")).alias("flag_rate"),
            "min_score",
            "max_score",
        )
    )


def payment_outcomes_per_order(payments: DataFrame) -> DataFrame:
    """Per order id: attempts with a known status and declined attempts.

    Used to pre-aggregate payments before joining them to order attributes, so
    a hot order is one row on the join's payment side.
    """
    return (
        with_id(payments)
        .groupBy("id_pedido")
        .agg(
            F.count("status").alias("attempts"),
            F.count_if(declined()).alias("declined"),
        )
    )

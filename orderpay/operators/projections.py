"""Column derivations and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderpay.functions.columns import fraud_flag, fraud_score, order_total
from orderpay.schemas import REPORT_COLUMNS


def with_order_total(orders: DataFrame, name: str = "valor_total") -> DataFrame:
    """Add (or replace) the exact order-row value ``valor_unitario * quantidade``."""
    return orders.withColumn(name, order_total())


def with_fraud_flag(payments: DataFrame) -> DataFrame:
    """Lift the anti-fraud flag and score out of ``avaliacao_fraude``."""
    return payments.withColumn("status_fraude", fraud_flag()).withColumn(
        "score_fraude", fraud_score()
    )


def report_columns(joined: DataFrame) -> DataFrame:
    """The report's five columns, in report order. The value is the order's, not the amount paid."""
    return joined.select(*REPORT_COLUMNS)

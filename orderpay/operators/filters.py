"""Row filters of the declined-but-legitimate report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpay.functions.columns import declined, not_flagged, year_range


def declined_payments(payments: DataFrame) -> DataFrame:
    """Keep declined attempts (``status = false``); a NULL status is dropped."""
    return payments.where(declined())


def not_fraudulent(payments: DataFrame) -> DataFrame:
    """Keep payments the anti-fraud check did not flag: false, NULL flag or NULL assessment."""
    return payments.where(not_flagged())


def declined_legitimate(payments: DataFrame) -> DataFrame:
    """Declined attempts the anti-fraud check did not flag."""
    return not_fraudulent(declined_payments(payments))


def created_in_year(
    orders: DataFrame, year: int | None = None, tz: str | None = "UTC", ts: str = "data_criacao"
) -> DataFrame:
    """Keep orders created in ``year`` (or the current year when None); NULL times are dropped.

    The test is a half-open range on the raw column, so the Parquet reader can
    skip row groups by their min/max statistics.
    """
    return orders.where(year_range(ts, year, tz))


def with_id(df: DataFrame, key: str = "id_pedido") -> DataFrame:
    """Drop rows whose key is NULL; they can never match in an equi-join."""
    return df.where(F.col(key).isNotNull())

"""Typed order and payment tables stored as Parquet under one folder.

A folder of tables holds one ``<name>.parquet`` dataset per table, for example
``pedidos.parquet`` (typed orders), ``pagamentos.parquet`` (typed payments),
``pedidos_raw.parquet`` and ``pagamentos_raw.parquet`` (landed feed lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpay.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS


def table_path(tables: str, name: str) -> str:
    """Location of table ``name`` in the folder ``tables``."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder."""
    return spark.read.parquet(table_path(tables, name))


def read_orders_table(spark: SparkSession, tables: str) -> DataFrame:
    """Typed orders, one product per row, columns in schema order."""
    return read_table(spark, tables, "pedidos").select(*ORDER_COLUMNS)


def read_payments_table(spark: SparkSession, tables: str) -> DataFrame:
    """Typed payment attempts with the nested fraud assessment, columns in schema order."""
    return read_table(spark, tables, "pagamentos").select(*PAYMENT_COLUMNS)


def read_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Landed order-feed lines: ``file_path, line_number, line, arrived_at``."""
    return read_table(spark, tables, "pedidos_raw")


def read_payment_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Landed payment-feed lines: ``file_path, line_number, line, arrived_at``."""
    return read_table(spark, tables, "pagamentos_raw")

"""Accounting for every landed line: was it skipped, rejected, seen before or new?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpay.functions.parsing import without_trailing_cr
from orderpay.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS
from orderpay.sinks import write_table
from orderpay.sources.orders_feed import order_line_problems
from orderpay.sources.payments_feed import payment_line_problems

GROUPS = ("skipped", "rejected", "repeated", "new_rows")


def _audit(feed: str, lines: DataFrame, skipped: Column, judged: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per file of a feed. A row is new in the first file that has it, by arrival and then by path."""
    files = lines.groupBy("file_path").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines"), F.count_if(skipped).alias("skipped")
    )
    good = F.col("reason").isNull()
    fits = judged.groupBy("file_path").agg(F.count_if(~good).alias("rejected"), F.count_if(good).alias("good"))
    first = judged.where(good).groupBy(*columns).agg(F.min(F.struct("arrived_at", "file_path")).alias("first"))
    new = first.groupBy(F.col("first.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("new_rows"))
    counted = files.join(fits, "file_path", "left").join(new, "file_path", "left").fillna(0, ["rejected", "good", "new_rows"])
    return counted.select(
        F.lit(feed).alias("feed"), "file_path", "arrived_at", "lines", "skipped", "rejected", (F.col("good") - F.col("new_rows")).alias("repeated"), "new_rows"
    )


def load_audit(order_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """One row per landed file of both feeds, with its lines in four groups.

    ``skipped`` are headers of order files and empty lines, ``rejected`` those
    that don't fit the schema, ``repeated`` those whose row an earlier line of
    the feed gave already, and ``new_rows`` the rest.
    """
    empty = without_trailing_cr(F.col("line")) == ""
    header = F.col("line_number") <= 1
    return _audit("pedidos", order_lines, header | empty, order_line_problems(order_lines), ORDER_COLUMNS).unionByName(
        _audit("pagamentos", payment_lines, empty, payment_line_problems(payment_lines), PAYMENT_COLUMNS)
    )


def write_load_audit(order_lines: DataFrame, payment_lines: DataFrame, output: str) -> str:
    """Write the audit, replacing ``output``; fails if the groups of any file don't add up to its lines."""
    total = sum((F.col(group) for group in GROUPS), F.lit(0))
    failure = F.raise_error(F.concat(F.lit("lines unaccounted for in "), F.col("file_path"))).cast("bigint")
    checked = F.when(total == F.col("lines"), F.col("lines")).otherwise(failure)
    write_table(load_audit(order_lines, payment_lines).withColumn("lines", checked), output)
    return output

"""File-to-file jobs: the report job and the tables it maintains.

Inputs are either folders of landed files (read at any depth, gzip or plain)
or DataFrames of landed lines (``file_path, line_number, line, arrived_at``).
Both inputs are resolved before anything is written, so a missing input path
fails the job while the previous output is still intact. Spark's exceptions
propagate: a failed job fails.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.functions.columns import declined, month_start, not_flagged, wall_clock_expr
from orderpay.operators.filters import created_in_year, declined_legitimate, with_id
from orderpay.operators.joins import order_value
from orderpay.operators.projections import with_order_total
from orderpay.operators.quality import distinct_rows
from orderpay.plans.reports import (
    declined_legitimate_all_years,
    declined_legitimate_report,
    payment_status_profile,
)
from orderpay.sinks import publish_table, write_table
from orderpay.sources.feed_repair import repaired_orders, repaired_payments, repairs, with_repairs
from orderpay.sources.landed import read_landed_files, unnumbered_lines
from orderpay.sources.orders_feed import parse_order_lines, split_order_lines
from orderpay.sources.payments_feed import parse_payment_lines, split_payment_lines
from orderpay.storage import written_once

log = logging.getLogger(__name__)

Source = str | DataFrame


def landed_lines(
    spark: SparkSession, source: Source, arrived_by: dt.datetime | None = None, whole_files: bool = True
) -> DataFrame:
    """Landed lines of a feed from a folder or a DataFrame of lines.

    ``arrived_by`` keeps only the files that had landed by that instant (their
    ``arrived_at``, the file's modification time for folders), which replays
    the job as it would have run then. ``whole_files=False`` reads folders
    line by line (for very large files).
    """
    if isinstance(source, str):
        lines = read_landed_files(spark, source, whole_files=whole_files)
    else:
        lines = source
    if arrived_by is not None:
        lines = lines.where(F.col("arrived_at") <= F.lit(arrived_by))
    return lines


def feed_tables(
    spark: SparkSession,
    orders: Source,
    payments: Source,
    fraud_flag_key: str = "status_fraude",
    fraud_score_key: str = "score_fraude",
    arrived_by: dt.datetime | None = None,
    sep: str = ";",
    header: bool = True,
    whole_files: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Typed orders and payments parsed from both landed feeds."""
    order_rows = parse_order_lines(landed_lines(spark, orders, arrived_by, whole_files), sep=sep, header=header)
    if isinstance(payments, str):
        payments = unnumbered_lines(spark.read, payments)
    payment_rows = parse_payment_lines(landed_lines(spark, payments, arrived_by), fraud_flag_key, fraud_score_key)
    return order_rows, payment_rows


def run_report(
    spark: SparkSession,
    orders: Source,
    payments: Source,
    output: str,
    year: int | None = 2025,
    tz: str | None = "UTC",
    fraud_flag_key: str = "status_fraude",
    fraud_score_key: str = "score_fraude",
    arrived_by: dt.datetime | None = None,
    profile_rows: int = 100,
    publish: bool = False,
    sep: str = ";",
    header: bool = True,
    whole_files: bool = True,
) -> str:
    """Read both feeds, price the orders, report the year's declined-but-legitimate orders.

    Before writing, the status pairs of all payments are shown (up to
    ``profile_rows``, untruncated). The sorted report replaces ``output``
    (reading its files in name order gives the report order); with
    ``publish=True`` it becomes a new version under ``output`` instead, so
    readers never see a partial folder. ``year=None`` uses the calendar year
    in which the job runs. ``sep`` and ``header`` describe the order files;
    ``whole_files=False`` reads the order files line by line too. Each feed is parsed once,
    into a typed table in the checkpoint folder. Returns the folder written.
    """
    order_rows, payment_rows = feed_tables(
        spark, orders, payments, fraud_flag_key, fraud_score_key, arrived_by, sep, header, whole_files
    )
    priced = with_order_total(written_once(order_rows, "report-orders"))
    payment_rows = written_once(payment_rows, "report-payments")
    profile = payment_status_profile(payment_rows)
    log.info("payment status pairs before writing the report")
    profile.show(profile_rows, truncate=False)
    report = declined_legitimate_report(priced, payment_rows, year, tz)
    if publish:
        return publish_table(report, output)
    write_table(report, output)
    return output


def validate_order_feed(
    spark: SparkSession,
    orders: Source,
    good_output: str,
    quarantine_output: str,
    sep: str = ";",
    header: bool = True,
) -> tuple[str, str]:
    """Write the order lines that fit the schema as typed orders, and the rest with a reason.

    Every data line lands in exactly one of the two tables (each replaced).
    The lines are parsed once per table: two passes over the input instead of
    a cache that would need as much disk as the feed.
    """
    good, bad = split_order_lines(landed_lines(spark, orders), sep, header)
    write_table(good, good_output)
    write_table(bad, quarantine_output)
    return good_output, quarantine_output


def validate_payment_feed(
    spark: SparkSession, payments: Source, good_output: str, quarantine_output: str
) -> tuple[str, str]:
    """Write the payment lines that fit the schema as typed payments, and the rest with a reason."""
    good, bad = split_payment_lines(landed_lines(spark, payments))
    write_table(good, good_output)
    write_table(bad, quarantine_output)
    return good_output, quarantine_output


def repair_feeds(order_lines: DataFrame, payment_lines: DataFrame, orders_output: str, payments_output: str, repairs_output: str) -> str:
    """Write both typed tables with recovered values, and a list of every value recovered; replaces all three folders."""
    feeds = {"pedidos": (repaired_orders(order_lines), orders_output), "pagamentos": (repaired_payments(payment_lines), payments_output)}
    for repaired, output in feeds.values():
        write_table(with_repairs(repaired), output)
    listed = [repairs(feed, repaired) for feed, (repaired, _) in feeds.items()]
    write_table(listed[0].unionByName(listed[1]), repairs_output)
    return repairs_output


def write_priced_orders(orders: DataFrame, output: str) -> str:
    """Write every order row with its exact value, replacing ``output``."""
    write_table(with_order_total(orders), output)
    return output


def write_deduplicated_payments(payments: DataFrame, output: str) -> str:
    """Write one copy of each distinct payment row, replacing ``output``."""
    write_table(distinct_rows(payments), output)
    return output


def write_report_by_year(orders: DataFrame, payments: DataFrame, output: str, tz: str = "UTC") -> str:
    """Write the report of every year as one folder per order year (``ano=YYYY``), replacing ``output``.

    The rows are range-partitioned and sorted by year and report order, so
    each year's files, read in name order, give the report order.
    """
    write_table(declined_legitimate_all_years(orders, payments, tz), output, partition_by=("ano",))
    return output


def order_ledger(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order: its value, its payment attempts and how it ended. Neither table may hold repeated rows.

    An order with an approved attempt is ``paid``. Any other is
    ``declined_legitimate`` if a declined attempt wasn't flagged as fraud,
    ``declined_fraud`` if all were, and ``unpaid`` without declined attempts.
    """
    per_order = with_id(orders).groupBy("id_pedido").agg(
        F.min("data_criacao").alias("data_criacao"), F.max("uf").alias("uf"), F.max("id_cliente").alias("id_cliente"), order_value().alias("order_value")
    )
    outcomes = with_id(payments).groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(declined()).alias("declined"), F.count_if(F.col("status")).alias("approved"),
        F.count_if(declined() & not_flagged()).alias("_legitimate"),
    )
    joined = per_order.join(outcomes, "id_pedido", "left").fillna(0, ["attempts", "declined", "approved", "_legitimate"])
    outcome = (
        F.when(F.col("approved") > 0, "paid").when(F.col("_legitimate") > 0, "declined_legitimate").when(F.col("declined") > 0, "declined_fraud")
    ).otherwise("unpaid")
    return joined.withColumn("outcome", outcome).drop("_legitimate")


def run_ledger(spark: SparkSession, orders: Source, payments: Source, output: str, order_rows: str, payment_rows: str) -> str:
    """Parse both feeds, write their rows without repeats, and write the ledger made from those tables.

    ``order_rows`` and ``payment_rows`` are the folders of the two tables.
    All three folders are replaced, so landing a file again changes nothing.
    """
    for rows, folder in zip(feed_tables(spark, orders, payments), (order_rows, payment_rows), strict=True):
        write_table(distinct_rows(rows), folder)
    write_table(order_ledger(spark.read.parquet(order_rows), spark.read.parquet(payment_rows)), output)
    return output


def report_restatement(order_lines: DataFrame, payment_lines: DataFrame, year: int = 2025, tz: str = "UTC") -> DataFrame:
    """How the report of ``year`` changed after each order month was closed: its rows and value then and now.

    A month closes one calendar month after its end. A report row is known as
    soon as both its order line and its payment line have arrived. Payments
    are counted per order and arrival before the join.
    """
    orders = created_in_year(parse_order_lines(order_lines, keep=("arrived_at",)), year, tz)
    orders = with_id(with_order_total(orders)).withColumnRenamed("arrived_at", "ordered")
    attempts = with_id(declined_legitimate(parse_payment_lines(payment_lines, keep=("arrived_at",))))
    attempts = attempts.groupBy("id_pedido", "arrived_at").agg(F.count(F.lit(1)).alias("n"))
    month = month_start("data_criacao", tz)
    known = wall_clock_expr(F.greatest("ordered", "arrived_at"), tz) < F.add_months(month, 2).cast("timestamp_ntz")
    pairs = orders.join(attempts, "id_pedido").select(
        month.alias("mes"), "n", (F.col("valor_total") * F.col("n")).alias("value"), known.alias("known")
    )
    at_close = F.col("known")
    return pairs.groupBy("mes").agg(
        F.coalesce(F.sum(F.when(at_close, F.col("n"))), F.lit(0)).alias("rows_at_close"),
        F.sum(F.when(at_close, F.col("value"))).cast("decimal(38,2)").alias("value_at_close"),
        F.sum("n").alias("rows_now"),
        F.sum("value").cast("decimal(38,2)").alias("value_now"),
    )

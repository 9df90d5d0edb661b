"""Streaming jobs over the landed feeds.

Appending jobs (ingestion, the report, deduplicated payments) use the Parquet
file sink, whose commit log makes a re-run micro-batch replace rather than
repeat its files. Running aggregates keep their totals in the state store
(checkpointed with the query) and append each micro-batch's changed groups,
tagged with the batch id, to a change table; the current totals are the last
value of every group (``current_totals``). A re-run batch appends the same
values again under the same id, which leaves the current totals unchanged.

For large state, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider; the state is partitioned by group across
``spark.sql.shuffle.partitions`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpay.functions.columns import calendar_date, declined, fraud_flag, not_flagged, order_total
from orderpay.operators.filters import created_in_year
from orderpay.plans.reports import declined_legitimate_pairs
from orderpay.schemas import PAYMENT_COLUMNS
from orderpay.sources.landed import stream_landed_files, stream_landed_lines
from orderpay.sources.orders_feed import parse_order_lines
from orderpay.sources.payments_feed import parse_payment_lines
from orderpay.storage import written_once

BATCH = "batch_id"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _append(df: DataFrame, table: str, checkpoint: str, available_now: bool, interval: str,
            name: str) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .outputMode("append")
        .queryName(name)
    )
    return _trigger(writer, available_now, interval).start()


def _changes(df: DataFrame, table: str, checkpoint: str, available_now: bool, interval: str,
             name: str) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)

    writer = (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .queryName(name)
    )
    return _trigger(writer, available_now, interval).start()


def ingest_orders(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  available_now: bool = True, interval: str = "1 minute",
                  max_files_per_trigger: int | None = None, packed: bool = False) -> StreamingQuery:
    """Append the typed rows of every order file landing under ``landing`` to the Parquet ``table``.

    ``packed`` says that the files lie there as rows (see :func:`stream_landed_files`).
    """
    rows = parse_order_lines(stream_landed_files(spark, landing, max_files_per_trigger, packed=packed))
    return _append(rows, table, checkpoint, available_now, interval, "ingest_orders")


def ingest_payments(spark: SparkSession, landing: str, table: str, checkpoint: str,
                    available_now: bool = True, interval: str = "1 minute",
                    max_files_per_trigger: int | None = None,
                    fraud_flag_key: str = "status_fraude") -> StreamingQuery:
    """Append the typed rows of every payment file landing under ``landing`` to the Parquet ``table``."""
    rows = parse_payment_lines(stream_landed_lines(spark, landing, max_files_per_trigger), fraud_flag_key)
    return _append(rows, table, checkpoint, available_now, interval, "ingest_payments")


def dedup_payments(spark: SparkSession, landing: str, table: str, checkpoint: str,
                   available_now: bool = True, interval: str = "1 minute",
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each distinct payment row once, dropping copies delivered before (re-landed files too).

    The rows already delivered are the query's state; it grows with the
    number of distinct rows.
    """
    rows = parse_payment_lines(stream_landed_lines(spark, landing, max_files_per_trigger))
    return _append(rows.dropDuplicates(list(PAYMENT_COLUMNS)), table, checkpoint, available_now, interval,
                   "dedup_payments")


def report(spark: SparkSession, orders: DataFrame, landing: str, table: str, checkpoint: str,
           year: int = 2025, tz: str = "UTC", available_now: bool = True, interval: str = "1 minute",
           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add the report rows of each micro-batch of landed payment files to ``table``.

    ``orders`` is a fixed table of typed orders; those of the year are written
    to the checkpoint folder once, before the stream starts. Each micro-batch is joined as
    a batch (so a hot order inside it is salted like in the batch report) and
    written to its own folder ``batch_id=<n>`` under ``table``; a re-run
    micro-batch overwrites its folder, so every landed payment counts once,
    however late. Read the table with :func:`report_rows`.
    """
    payments = parse_payment_lines(stream_landed_lines(spark, landing, max_files_per_trigger))
    of_year = written_once(created_in_year(orders, year, tz), "report-orders")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = declined_legitimate_pairs(of_year, batch, year, tz)
        rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")

    writer = (
        payments.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .queryName("report")
    )
    return _trigger(writer, available_now, interval).start()


def report_rows(spark: SparkSession, table: str) -> DataFrame:
    """All rows written so far by :func:`report`, without the batch folder column."""
    return spark.read.parquet(table).drop(BATCH)


def status_profile(spark: SparkSession, landing: str, changes: str, checkpoint: str,
                   available_now: bool = True, interval: str = "1 minute",
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running payment counts per (status, fraud flag), NULL a value of its own."""
    payments = parse_payment_lines(stream_landed_lines(spark, landing, max_files_per_trigger))
    counts = (
        payments.select("status", fraud_flag().alias("status_fraude"))
        .groupBy("status", "status_fraude")
        .agg(F.count(F.lit(1)).alias("payments"))
    )
    return _changes(counts, changes, checkpoint, available_now, interval, "status_profile")


def customer_spend(spark: SparkSession, landing: str, changes: str, checkpoint: str,
                   available_now: bool = True, interval: str = "1 minute",
                   max_files_per_trigger: int | None = None, packed: bool = False) -> StreamingQuery:
    """Running exact order value per customer as order files land, as rows if ``packed``."""
    orders = parse_order_lines(stream_landed_files(spark, landing, max_files_per_trigger, packed=packed))
    spend = orders.groupBy("id_cliente").agg(F.sum(order_total()).cast("decimal(38,2)").alias("valor_total"))
    return _changes(spend, changes, checkpoint, available_now, interval, "customer_spend")


def declined_by_day(spark: SparkSession, landing: str, changes: str, checkpoint: str,
                    tz: str = "UTC", available_now: bool = True, interval: str = "1 minute",
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running counts of declined, unflagged payments per processing day and method, late files included.

    No watermark: a file that lands months late still updates its day.
    """
    payments = parse_payment_lines(stream_landed_lines(spark, landing, max_files_per_trigger))
    counted = payments.where(declined() & not_flagged() & F.col("data_processamento").isNotNull())
    daily = (
        counted.select(calendar_date("data_processamento", tz).alias("dia"), "forma_pagamento")
        .groupBy("dia", "forma_pagamento")
        .agg(F.count(F.lit(1)).alias("declined"))
    )
    return _changes(daily, changes, checkpoint, available_now, interval, "declined_by_day")


def current_totals(spark: SparkSession, changes: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest value of every group in a change table written by a running aggregate."""
    df = spark.read.parquet(changes)
    latest = [F.max_by(F.col(v), F.col(BATCH)).alias(v) for v in values]
    return df.groupBy(*keys).agg(*latest).select(*keys, *values)

"""Named queries over a folder of tables.

Each function takes a session and the folder that holds the tables
(``pedidos.parquet``, ``pagamentos.parquet``, ``pedidos_raw.parquet``,
``pagamentos_raw.parquet``) and returns a lazy DataFrame. They are the
entry points a scheduler or notebook calls; the logic lives in
:mod:`orderpay.plans` and :mod:`orderpay.operators`.

Calendar questions are answered in UTC, whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.functions.columns import calendar_year, order_total
from orderpay.operators import aggregates, quality, sampling, sketches
from orderpay.operators.filters import declined_legitimate
from orderpay.operators.joins import payments_without_order
from orderpay.operators.ranking import top_k_per_group
from orderpay.plans import customers, feeds, jobs, load_audit, model
from orderpay.plans import payments as pay
from orderpay.plans import reports
from orderpay.schemas import PAYMENT_COLUMNS, REPORT_COLUMNS
from orderpay.sinks import read_published
from orderpay.sources import orders_feed, payments_feed
from orderpay.sources.landed import dated_files_only
from orderpay.sources.tables import (
    read_order_lines,
    read_orders_table,
    read_payment_lines,
    read_payments_table,
)
from orderpay.storage import work_path

REPORT_YEAR = 2025
TZ = "UTC"

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_orders_table(spark, tables), read_payments_table(spark, tables)


# --- the report -----------------------------------------------------------


def declined_legitimate_orders(spark: SparkSession, tables: str) -> DataFrame:
    """The 2025 orders once per declined, unflagged payment, sorted for the report."""
    orders, payments = _tables(spark, tables)
    return reports.declined_legitimate_report(orders, payments, REPORT_YEAR, TZ)


def declined_legitimate_orders_current_year(spark: SparkSession, tables: str) -> DataFrame:
    """The report for the calendar year (UTC) in which the query runs."""
    orders, payments = _tables(spark, tables)
    return reports.declined_legitimate_report(orders, payments, None, TZ)


def declined_legitimate_by_state_method(spark: SparkSession, tables: str) -> DataFrame:
    """Report rows, distinct orders and value per state and payment method (2025)."""
    orders, payments = _tables(spark, tables)
    pairs = reports.declined_legitimate_counts(orders, payments, REPORT_YEAR, TZ)
    return reports.report_by_state_method(pairs)


def declined_legitimate_by_method_key(spark: SparkSession, tables: str) -> DataFrame:
    """The 2025 report per canonical payment method, whatever its spelling."""
    orders, payments = _tables(spark, tables)
    pairs = reports.declined_legitimate_counts(orders, payments, REPORT_YEAR, TZ)
    return reports.report_by_method_key(pairs)


def declined_legitimate_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly trend of the report over all years."""
    orders, payments = _tables(spark, tables)
    pairs = reports.declined_legitimate_counts(orders, payments, reports.ALL_YEARS, TZ)
    return reports.report_by_month(pairs, TZ)


def top_customers_declined_legitimate(spark: SparkSession, tables: str) -> DataFrame:
    """The ten customers with the most value in the 2025 report."""
    orders, payments = _tables(spark, tables)
    return reports.top_report_customers(orders, payments, REPORT_YEAR, 10, TZ)


def declined_legitimate_payments(spark: SparkSession, tables: str) -> DataFrame:
    """All declined, unflagged payment attempts, with no join and no year filter."""
    return declined_legitimate(read_payments_table(spark, tables))


def orders_with_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Every order row paired with every payment attempt of the same order."""
    orders, payments = _tables(spark, tables)
    return pay.orders_with_payments(orders, payments)


# --- profiles -------------------------------------------------------------


def payment_status_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The (status, fraud flag) pairs that occur, ordered NULL, false, true."""
    return reports.payment_status_profile(read_payments_table(spark, tables))


def status_profile_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Payments per (status, fraud flag) pair."""
    payments = read_payments_table(spark, tables)
    return aggregates.sort_status_pairs(aggregates.status_pair_counts(payments))


def status_profile_by_method(spark: SparkSession, tables: str) -> DataFrame:
    """Payments per method, status and fraud flag."""
    payments = read_payments_table(spark, tables)
    return aggregates.status_pair_counts(payments, by=("forma_pagamento",))


def fraud_rate_by_method(spark: SparkSession, tables: str) -> DataFrame:
    """Share of assessed payments flagged as fraud, per method as given."""
    return aggregates.fraud_rate_by_method(read_payments_table(spark, tables))


def fraud_score_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Flag rate per anti-fraud score band of width 0.1."""
    return aggregates.fraud_score_calibration(read_payments_table(spark, tables))


def decline_rate_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Share of payment attempts declined, per state of the order."""
    orders, payments = _tables(spark, tables)
    return pay.decline_rate_by_state(orders, payments)


def payment_method_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Raw payment-method spellings with their canonical method and payment count."""
    return pay.payment_method_variants(read_payments_table(spark, tables))


def approval_rate_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Share of attempts approved per month of processing (UTC) and canonical method."""
    return pay.approval_rate_by_month(read_payments_table(spark, tables), TZ)


def card_attempt_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Orders with five or more declined card attempts within one UTC hour."""
    return pay.card_attempt_bursts(read_payments_table(spark, tables))


# --- customers ------------------------------------------------------------


def customer_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Total order value per customer over all orders."""
    return aggregates.customer_spend(read_orders_table(spark, tables))


def top_customers(spark: SparkSession, tables: str) -> DataFrame:
    """The ten customers with the largest total order value."""
    return reports.top_customers(read_orders_table(spark, tables))


def top_customers_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """The ten customers with the largest order value in each calendar year."""
    orders = read_orders_table(spark, tables).where(F.col("data_criacao").isNotNull())
    spend = aggregates.customer_spend(orders, by=(calendar_year("data_criacao", TZ).alias("ano"),))
    ranked = top_k_per_group(spend, "ano")
    return ranked.select("ano", "id_cliente", "valor_total", F.col("rank").cast("int"))


def spend_by_state_year(spark: SparkSession, tables: str) -> DataFrame:
    """Order rows and value per state and year of creation."""
    return aggregates.spend_by_state_year(read_orders_table(spark, tables), TZ)


# --- payments over time ---------------------------------------------------


def attempts_per_order(spark: SparkSession, tables: str) -> DataFrame:
    """Attempts by outcome and first/last processing time per payment order id."""
    return aggregates.attempts_per_order(read_payments_table(spark, tables))


def paid_after_decline(spark: SparkSession, tables: str) -> DataFrame:
    """Orders declined and later approved."""
    return pay.paid_after_decline(read_payments_table(spark, tables))


def never_approved_legitimate(spark: SparkSession, tables: str) -> DataFrame:
    """2025 report orders that never got an approved payment."""
    orders, payments = _tables(spark, tables)
    return pay.never_approved_legitimate(orders, payments, REPORT_YEAR, TZ)


def processing_lag_by_method(spark: SparkSession, tables: str) -> DataFrame:
    """Order-to-processing time per payment method."""
    orders, payments = _tables(spark, tables)
    return pay.processing_lag_by_method(orders, payments)


def recovered_lost_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Every lost sale of 2025 with its customer's next paid order, to tell lost sales from postponed ones."""
    return pay.recovered_lost_sales(*_tables(spark, tables), REPORT_YEAR, TZ)


def repeat_declines_by_customer(spark: SparkSession, tables: str) -> DataFrame:
    """Churn-risk candidates: customers with unflagged declines in several distinct months."""
    orders, payments = _tables(spark, tables)
    return pay.repeat_declines_by_customer(orders, payments, TZ)


def next_method_after_decline(spark: SparkSession, tables: str) -> DataFrame:
    """Which payment method follows an unflagged decline, and how often it is approved."""
    return pay.next_method_after_decline(read_payments_table(spark, tables))


def late_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Attempts processed in a later calendar year than their order."""
    orders, payments = _tables(spark, tables)
    return pay.late_payments(orders, payments, TZ)


# --- data quality ---------------------------------------------------------


def orphan_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Payment attempts whose order id matches no order."""
    orders, payments = _tables(spark, tables)
    return payments_without_order(payments, orders).select(*PAYMENT_COLUMNS)


def orders_without_payment(spark: SparkSession, tables: str) -> DataFrame:
    """Orders with no payment attempt at all."""
    orders, payments = _tables(spark, tables)
    return pay.orders_without_payment(orders, payments)


def key_case_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Payments that match an order only after trimming and lower-casing the id."""
    orders, payments = _tables(spark, tables)
    return pay.key_case_mismatch(orders, payments)


def amount_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Approved payments whose amount differs from the order value."""
    orders, payments = _tables(spark, tables)
    return pay.amount_mismatch(orders, payments)


def refunds_due(spark: SparkSession, tables: str) -> DataFrame:
    """Orders for which more was approved than they cost, such as double charges."""
    return pay.refunds_due(*_tables(spark, tables))


def payment_velocity(spark: SparkSession, tables: str) -> DataFrame:
    """What each attempt's customer tried to pay in the hour and the day before, as input for anti-fraud rules."""
    return customers.payment_velocity(*_tables(spark, tables))


def retention_by_first_outcome(spark: SparkSession, tables: str) -> DataFrame:
    """How many customers keep ordering, by how the payment of their first order ended."""
    return customers.retention_by_first_outcome(*_tables(spark, tables), TZ)


def customer_rfm(spark: SparkSession, tables: str) -> DataFrame:
    """Every paying customer scored by how recently, how often and for how much they bought."""
    return customers.customer_rfm(*_tables(spark, tables))


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Products ordered together, and how much more often than by chance."""
    return customers.products_bought_together(read_orders_table(spark, tables))


def duplicate_order_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Order rows delivered more than once, with their number of copies."""
    return quality.duplicate_rows(read_orders_table(spark, tables))


def duplicate_payment_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Payment rows delivered more than once, with their number of copies."""
    return quality.duplicate_rows(read_payments_table(spark, tables))


def null_profile_orders(spark: SparkSession, tables: str) -> DataFrame:
    """NULL count per column of the orders table."""
    return quality.null_profile(read_orders_table(spark, tables))


def null_profile_payments(spark: SparkSession, tables: str) -> DataFrame:
    """NULL count per column and nested field of the payments table."""
    return quality.null_profile(read_payments_table(spark, tables), nested=True)


def invalid_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Order rows breaking validity rules, with every broken rule."""
    return quality.order_rule_violations(read_orders_table(spark, tables))


# --- landed feeds ---------------------------------------------------------


def ingest_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed order line typed under the fixed order schema."""
    return orders_feed.parse_order_lines(read_order_lines(spark, tables))


def ingest_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed payment line typed under the fixed nested payment schema."""
    return payments_feed.parse_payment_lines(read_payment_lines(spark, tables))


def ingest_payments_fraud_key(spark: SparkSession, tables: str) -> DataFrame:
    """Landed payments with the fraud flag read from the key ``fraude``."""
    return payments_feed.parse_payment_lines(read_payment_lines(spark, tables), fraud_flag_key="fraude")


def ingest_payments_drop_malformed(spark: SparkSession, tables: str) -> DataFrame:
    """Landed payments with the flag under ``fraude``, without the lines that lose data in parsing."""
    return payments_feed.parse_in_mode(read_payment_lines(spark, tables), "DROPMALFORMED", fraud_flag_key="fraude")


def ingest_orders_dated(spark: SparkSession, tables: str) -> DataFrame:
    """Landed order lines of dated feed files only."""
    return orders_feed.parse_order_lines(dated_files_only(read_order_lines(spark, tables), "pedidos"))


def ingest_payments_dated(spark: SparkSession, tables: str) -> DataFrame:
    """Landed payment lines of dated feed files only."""
    return payments_feed.parse_payment_lines(
        dated_files_only(read_payment_lines(spark, tables), "pagamentos")
    )


def ingest_orders_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines validated into a typed table and a quarantine table; returns the quarantine.

    Each bad data line comes with the first reason it does not fit the order schema.
    """
    _, quarantine = jobs.validate_order_feed(
        spark, read_order_lines(spark, tables), work_path(spark, "orders_good"), work_path(spark, "orders_bad")
    )
    return spark.read.parquet(quarantine)


def ingest_payments_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Payment lines validated into a typed table and a quarantine table; returns the quarantine."""
    _, quarantine = jobs.validate_payment_feed(
        spark, read_payment_lines(spark, tables), work_path(spark, "payments_good"), work_path(spark, "payments_bad")
    )
    return spark.read.parquet(quarantine)


def file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files of both feeds: lines, naming, header, arrival and lateness."""
    return feeds.file_inventory(read_order_lines(spark, tables), read_payment_lines(spark, tables))


def feed_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Days without a properly named file, for each feed and source."""
    return feeds.feed_gaps(file_inventory(spark, tables))


def payment_feed_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Every key and JSON type in the landed payment files, and when it was first and last seen."""
    return feeds.payment_feed_keys(read_payment_lines(spark, tables))


def report_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and value of the 2025 report per order month, as known when the month was closed and now."""
    return jobs.report_restatement(read_order_lines(spark, tables), read_payment_lines(spark, tables), REPORT_YEAR, TZ)


# --- approximate summaries and samples --------------------------------------

SAMPLE_SEED = 20250101
MODEL_SEED = 42


def approx_distinct_customers_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct customers per state, from HyperLogLog sketches."""
    return sketches.approx_distinct(read_orders_table(spark, tables), "uf", "id_cliente", "customers_est")


def approx_order_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order-row value per state."""
    return sketches.approx_quantiles(read_orders_table(spark, tables), "uf", order_total())


def approx_report_orders_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct orders per state in the 2025 report."""
    orders, payments = _tables(spark, tables)
    counts = reports.declined_legitimate_counts(orders, payments, REPORT_YEAR, TZ)
    return sketches.approx_distinct(counts, "uf", "id_pedido", "orders_est")


def approx_hot_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Order ids holding at least about 1% of all payment attempts, found in one pass."""
    hot = sketches.heavy_hitters(read_payments_table(spark, tables).select("id_pedido"), "id_pedido")
    return hot.select(
        F.col("key").alias("id_pedido"), F.col("estimate").alias("attempts_est"), F.col("share").alias("share_est")
    )


def sample_report_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """A seeded 1% random sample of the 2025 report rows in every state (exact size per state)."""
    orders, payments = _tables(spark, tables)
    pairs = reports.declined_legitimate_pairs(
        orders, payments, REPORT_YEAR, TZ, extra=("produto",),
        payment_extra=("valor_pagamento", "data_processamento", "avaliacao_fraude"),
    )
    drawn = sampling.stratified_sample(
        pairs, "uf", 0.01, SAMPLE_SEED, hash_cols=[F.col(c) for c in pairs.columns]
    )
    return drawn.select(*REPORT_COLUMNS)


def fraud_flag_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fraud probability for every unassessed payment, from a model of the flag.

    The held-out area under the ROC curve is logged and written beside the
    saved model as a one-row table.
    """
    path = work_path(spark, "fraud_model")
    result = model.fit_fraud_model(read_payments_table(spark, tables), seed=MODEL_SEED, model_path=path)
    spark.createDataFrame([(float(result.holdout_auc),)], "holdout_auc double").write.mode(
        "overwrite"
    ).parquet(path + "_metrics")
    log.info("fraud flag model: held-out area under ROC %.4f", result.holdout_auc)
    return result.predictions


# --- jobs -----------------------------------------------------------------
# Each job writes under the session's checkpoint folder and returns what it wrote.

RERUN_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _report_job(spark: SparkSession, tables: str, name: str, **options) -> DataFrame:
    output = work_path(spark, name)
    jobs.run_report(
        spark, read_order_lines(spark, tables), read_payment_lines(spark, tables), output, **options
    )
    return spark.read.parquet(output)


def report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Both landed feeds parsed, the 2025 report written as sorted Parquet and read back."""
    return _report_job(spark, tables, "report_job", year=REPORT_YEAR, tz=TZ)


def report_job_current_year(spark: SparkSession, tables: str) -> DataFrame:
    """The report job for the calendar year (UTC) in which it runs."""
    return _report_job(spark, tables, "report_job_current_year", year=None, tz=TZ)


def report_job_fraud_key(spark: SparkSession, tables: str) -> DataFrame:
    """The report job with the fraud flag taken from the key ``fraude``."""
    return _report_job(spark, tables, "report_job_fraud_key", year=REPORT_YEAR, tz=TZ, fraud_flag_key="fraude")


def report_job_rerun(spark: SparkSession, tables: str) -> DataFrame:
    """The report job run over the files landed by mid-2025, then again over all files.

    The second run replaces the first run's output, which is read back.
    """
    output = work_path(spark, "report_job_rerun")
    orders, payments = read_order_lines(spark, tables), read_payment_lines(spark, tables)
    jobs.run_report(spark, orders, payments, output, year=REPORT_YEAR, tz=TZ, arrived_by=RERUN_CUTOFF)
    jobs.run_report(spark, orders, payments, output, year=REPORT_YEAR, tz=TZ)
    return spark.read.parquet(output)


def report_publish_atomic(spark: SparkSession, tables: str) -> DataFrame:
    """The report published as a new complete version, then read through the pointer."""
    base = work_path(spark, "report_publish_atomic")
    orders, payments = read_order_lines(spark, tables), read_payment_lines(spark, tables)
    jobs.run_report(spark, orders, payments, base, year=REPORT_YEAR, tz=TZ, arrived_by=RERUN_CUTOFF, publish=True)
    jobs.run_report(spark, orders, payments, base, year=REPORT_YEAR, tz=TZ, publish=True)
    return read_published(spark, base)


def order_ledger_job(spark: SparkSession, tables: str) -> DataFrame:
    """One row per order with its value, payment attempts and outcome, from both feeds without repeats."""
    output, orders, payments = (work_path(spark, name) for name in ("ledger", "ledger-orders", "ledger-payments"))
    jobs.run_ledger(spark, read_order_lines(spark, tables), read_payment_lines(spark, tables), output, orders, payments)
    return spark.read.parquet(output)


def priced_orders_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every order row with its exact value, written as Parquet and read back."""
    output = jobs.write_priced_orders(read_orders_table(spark, tables), work_path(spark, "priced_orders"))
    return spark.read.parquet(output)


def feed_repair_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every readable value that strict parsing turns into NULL; both repaired tables are written beside the list."""
    outputs = (work_path(spark, name) for name in ("repaired-orders", "repaired-payments", "repairs"))
    return spark.read.parquet(jobs.repair_feeds(read_order_lines(spark, tables), read_payment_lines(spark, tables), *outputs))


def load_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of every landed file as skipped, rejected, repeated or new, so that a load can be signed off."""
    lines = read_order_lines(spark, tables), read_payment_lines(spark, tables)
    return spark.read.parquet(load_audit.write_load_audit(*lines, work_path(spark, "load-audit")))


def inactive_customer_purge_job(spark: SparkSession, tables: str) -> DataFrame:
    """The payments that stay once customers who stopped buying a year ago are erased from both tables."""
    kept_orders, kept_payments = (work_path(spark, name) for name in ("kept-orders", "kept-payments"))
    customers.purge_inactive_customers(*_tables(spark, tables), kept_orders, kept_payments)
    return spark.read.parquet(kept_payments)


def dedup_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Payments without repeated deliveries, written as Parquet and read back."""
    output = jobs.write_deduplicated_payments(read_payments_table(spark, tables), work_path(spark, "dedup_payments"))
    return spark.read.parquet(output)


def declined_legitimate_all_years(spark: SparkSession, tables: str) -> DataFrame:
    """The report of every year written as one folder per order year, read back."""
    orders, payments = _tables(spark, tables)
    output = jobs.write_report_by_year(orders, payments, work_path(spark, "report_by_year"), TZ)
    return spark.read.parquet(output)


# --- reference SQL --------------------------------------------------------


def reference_sql(name: str) -> str:
    """Reference SQL of a named query, written for DuckDB over the same tables.

    Each ``<name>.sql`` file beside this module, and each statement of
    :mod:`orderpay.catalog.feed_sql`, states what the query returns in plain
    SQL over views named ``pedidos``, ``pagamentos``, ``pedidos_raw`` and
    ``pagamentos_raw``; the tests compare the Spark plan with it.
    """
    from pathlib import Path

    from orderpay.catalog.feed_sql import FEED_SQL

    if name in FEED_SQL:
        return FEED_SQL[name]
    return (Path(__file__).with_name(f"{name}.sql")).read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    from pathlib import Path

    from orderpay.catalog.feed_sql import FEED_SQL

    return sorted({p.stem for p in Path(__file__).parent.glob("*.sql")} | set(FEED_SQL))

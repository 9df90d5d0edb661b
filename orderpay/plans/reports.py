"""The declined-but-legitimate report and the summaries built on it.

The report answers: which orders had a payment declined although the
anti-fraud check did not flag it? It pairs every order row with every such
payment of the same order (exact id match), so an order appears once per
declined attempt, even when a later attempt was approved.

Filters are applied to each side before the join: the year range and the
status test reach the Parquet scan as pushed filters, and the join only sees
rows that can end up in the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpay.functions.columns import calendar_year, method_key, month_start
from orderpay.operators.aggregates import customer_spend, sort_status_pairs, status_pairs
from orderpay.operators.filters import created_in_year, declined_legitimate, with_id
from orderpay.operators.joins import join_payments
from orderpay.operators.projections import with_order_total
from orderpay.operators.ranking import top_k
from orderpay.schemas import REPORT_COLUMNS, REPORT_SORT_KEYS

ALL_YEARS = "all"
PORTION = 10


def _unique(names: tuple[str, ...]) -> list[str]:
    """Column names in first-seen order, each once."""
    return list(dict.fromkeys(names))


def _in_year(orders: DataFrame, year: int | str | None, tz: str | None) -> DataFrame:
    if year == ALL_YEARS:
        return orders.where(F.col("data_criacao").isNotNull())
    return created_in_year(orders, year, tz)


def declined_legitimate_pairs(
    orders: DataFrame,
    payments: DataFrame,
    year: int | str | None = 2025,
    tz: str | None = "UTC",
    extra: tuple[str, ...] = (),
    payment_extra: tuple[str, ...] = (),
) -> DataFrame:
    """Unsorted report rows: order rows paired with their declined, unflagged payments.

    ``year`` selects the calendar year of the order's creation in ``tz``;
    ``None`` is the year in which the query runs and ``"all"`` keeps every
    order with a creation time. ``extra`` names further order columns to keep
    (for example ``id_cliente``) and ``payment_extra`` further payment columns.
    Orders arrive priced or unpriced; a ``valor_total`` already present is
    used as given. A hot order's attempts are spread over several tasks by a
    salt drawn from their method, time and amount.
    """
    kept = _in_year(orders, year, tz)
    if "valor_total" not in kept.columns:
        kept = with_order_total(kept)
    kept = kept.select(*_unique(("id_pedido", "uf", "valor_total", "data_criacao", *extra)))
    salt_source = ("forma_pagamento", "data_processamento", "valor_pagamento")
    attempts = declined_legitimate(payments).select(*_unique(("id_pedido", *salt_source, *payment_extra)))
    pairs = join_payments(kept, attempts, salt_from=[F.col(c) for c in salt_source])
    return pairs.select(*REPORT_COLUMNS, *extra, *payment_extra)


def sorted_report(counts: DataFrame, lead: tuple[str, ...] = ()) -> DataFrame:
    """The report rows that ``counts`` stand for (see :func:`declined_legitimate_counts`), in report order.

    They are ordered by state, method, order time and id, ascending with NULLs
    first, behind the columns named in ``lead``. Strings compare by code point
    (Spark's binary collation). Rows equal in these (products of one order)
    follow by order value, so only fully equal rows tie.

    Rows are repeated after the sort. An order with very many attempts is
    sorted as portions of ``PORTION`` rows, so the sort deals it to several
    tasks, and none writes more than ``PORTION`` times its share.
    """
    starts = F.explode(F.sequence(F.lit(0), F.col("attempts") - 1, F.lit(PORTION))).alias("_start")
    portions = counts.select(*lead, *REPORT_COLUMNS, "attempts", starts)
    in_order = portions.orderBy(*[F.col(c).asc_nulls_first() for c in (*lead, *REPORT_SORT_KEYS, "valor_total", "_start")])
    copies = F.array_repeat(F.lit(0), F.least(F.lit(PORTION), F.col("attempts") - F.col("_start")).cast("int"))
    return in_order.select(*REPORT_COLUMNS, *lead, F.explode(copies).alias("_copy")).drop("_copy")


def declined_legitimate_report(
    orders: DataFrame, payments: DataFrame, year: int | None = 2025, tz: str | None = "UTC"
) -> DataFrame:
    """The sorted report for one calendar year (``None``: the year the query runs)."""
    return sorted_report(declined_legitimate_counts(orders, payments, year, tz))


def payment_status_profile(payments: DataFrame) -> DataFrame:
    """The (status, fraud flag) pairs that occur across all payments, ordered NULL, false, true."""
    return sort_status_pairs(status_pairs(payments))


def declined_legitimate_all_years(orders: DataFrame, payments: DataFrame, tz: str = "UTC") -> DataFrame:
    """Report rows of every year, with ``ano``, sorted by year and then as the report."""
    counts = declined_legitimate_counts(orders, payments, ALL_YEARS, tz)
    return sorted_report(counts.withColumn("ano", calendar_year("data_criacao", tz)), lead=("ano",))


def declined_legitimate_counts(
    orders: DataFrame,
    payments: DataFrame,
    year: int | str | None = 2025,
    tz: str | None = "UTC",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Report rows counted instead of listed: one row per order row and method, with ``attempts``.

    Summaries need no pairs. Payments are counted per order and method before
    the join, so an order with very many attempts is a few rows.
    """
    kept = _in_year(orders, year, tz)
    if "valor_total" not in kept.columns:
        kept = with_order_total(kept)
    kept = kept.select(
        *_unique(("id_pedido", "uf", "valor_total", "data_criacao", *extra))
    )
    attempts = with_id(declined_legitimate(payments)).groupBy("id_pedido", "forma_pagamento").agg(
        F.count(F.lit(1)).alias("attempts")
    )
    return with_id(kept).join(attempts, "id_pedido")


def _summary() -> list[Column]:
    """Report rows, distinct orders and exact value of rows that stand for ``attempts`` report rows each."""
    return [
        F.sum("attempts").alias("report_rows"),
        F.count_distinct("id_pedido").alias("orders"),
        F.sum(F.col("valor_total") * F.col("attempts")).cast("decimal(38,2)").alias("valor_total"),
    ]


def report_by_state_method(counts: DataFrame) -> DataFrame:
    """Report rows, distinct orders and value per state and method, both as given."""
    return counts.groupBy("uf", "forma_pagamento").agg(
        *_summary()
    )


def report_by_method_key(counts: DataFrame) -> DataFrame:
    """Report rows, distinct orders and value per canonical payment method (spellings folded)."""
    return counts.groupBy(method_key().alias("method_key")).agg(
        *_summary()
    )


def report_by_month(counts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Report rows, distinct orders and value per calendar month of order creation."""
    return (
        counts.withColumn("mes", month_start("data_criacao", tz))
        .groupBy("mes")
        .agg(
            *_summary(),
        )
    )


def top_report_customers(orders: DataFrame, payments: DataFrame, year: int = 2025, k: int = 10,
                         tz: str = "UTC") -> DataFrame:
    """The k customers with the most report value; each report row counts once."""
    pairs = declined_legitimate_counts(orders, payments, year, tz, extra=("id_cliente",))
    spend = pairs.groupBy("id_cliente").agg(_summary()[-1])
    return top_k(spend, k=k)


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest total order value over all given rows."""
    return top_k(customer_spend(orders), k=k)

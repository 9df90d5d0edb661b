"""The order feed: ';'-separated CSV files with a header line in each file.

Lines bind by position to the seven order columns under the fixed order
schema (never inferred). Parsing is a projection of native expressions over
the lines, so it runs in every task without shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpay.functions.parsing import (
    evaluated_once,
    parse_integer_text,
    parse_money_text,
    parse_timestamp_text,
    split_outside_quotes,
    without_trailing_cr,
)
from orderpay.schemas import ORDER_COLUMNS
from orderpay.sources.landed import dated_files_only, read_landed_files

FIELD_COUNT = len(ORDER_COLUMNS)


def order_data_lines(lines: DataFrame, sep: str = ";", header: bool = True) -> DataFrame:
    """Data lines of the order files: not empty once a trailing CR is removed, and not
    a file's first line when files carry a ``header``.

    Adds ``_fields``, the raw fields split on ``sep`` outside double quotes, quotes removed.
    """
    text = without_trailing_cr(F.col("line"))
    kept = lines.where(F.col("line_number") > 1) if header else lines
    texts = kept.withColumn("_text", text).where(F.col("_text") != "")
    return evaluated_once(texts, split_outside_quotes(F.col("_text"), sep).alias("_fields"))


def _raw_field(i: int):
    return F.nullif(F.get(F.col("_fields"), i), F.lit(""))


def typed_order_columns() -> list:
    """Typed order columns from ``_fields``: missing or empty fields are NULL, extras dropped."""
    raw = {name: _raw_field(i) for i, name in enumerate(ORDER_COLUMNS)}
    return [
        raw["id_pedido"].alias("id_pedido"),
        raw["produto"].alias("produto"),
        parse_money_text(raw["valor_unitario"]).alias("valor_unitario"),
        parse_integer_text(raw["quantidade"]).alias("quantidade"),
        parse_timestamp_text(raw["data_criacao"]).alias("data_criacao"),
        raw["uf"].alias("uf"),
        parse_integer_text(raw["id_cliente"]).alias("id_cliente"),
    ]


def parse_order_lines(
    lines: DataFrame,
    keep: tuple[str, ...] = (),
    sep: str = ";",
    header: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Typed orders from landed order lines (``file_path, line_number, line``).

    Each file's first line is skipped when files carry a ``header`` (even when
    it holds data) and empty lines are skipped; every other line gives one row,
    repeats kept. Text is kept exactly as landed. ``keep`` names line columns
    to carry along. ``mode`` says what happens to a line that does not fit the
    schema: ``PERMISSIVE`` keeps it with NULL in the fields that do not parse,
    ``DROPMALFORMED`` drops it, ``FAILFAST`` fails the query.
    """
    if mode == "PERMISSIVE":
        return order_data_lines(lines, sep, header).select(*keep, *typed_order_columns())
    judged = order_line_problems(lines, sep, header)
    return _apply_mode(judged, mode).select(*keep, *ORDER_COLUMNS)


def _apply_mode(judged: DataFrame, mode: str) -> DataFrame:
    if mode == "DROPMALFORMED":
        return judged.where(F.col("reason").isNull())
    if mode == "FAILFAST":
        return judged.where(fail_on_reason())
    raise ValueError(f"unknown mode {mode}")


def fail_on_reason():
    """A filter condition that is true for good lines and fails the query on a bad one."""
    failure = F.raise_error(F.concat(F.lit("malformed line ("), F.col("reason"), F.lit("): "),
                                     F.col("file_path"), F.lit(":"), F.col("line_number").cast("string")))
    return F.when(F.col("reason").isNotNull(), failure).otherwise(F.lit(True))


def order_line_problems(lines: DataFrame, sep: str = ";", header: bool = True) -> DataFrame:
    """Every data line with its typed columns and ``reason``: NULL when the line is good.

    The first reason that applies wins: ``field_count`` (not exactly seven
    fields), ``bad_number`` (a non-empty price, quantity or customer that does
    not parse), ``bad_time`` (a non-empty time that does not parse).
    """
    data = order_data_lines(lines, sep, header).select("*", *typed_order_columns())
    raw = {name: _raw_field(i) for i, name in enumerate(ORDER_COLUMNS)}

    def unparsed(name: str):
        return raw[name].isNotNull() & F.col(name).isNull()

    reason = (
        F.when(F.size("_fields") != FIELD_COUNT, F.lit("field_count"))
        .when(unparsed("valor_unitario") | unparsed("quantidade") | unparsed("id_cliente"), F.lit("bad_number"))
        .when(unparsed("data_criacao"), F.lit("bad_time"))
    )
    return data.withColumn("reason", reason).drop("_text", "_fields")


def split_order_lines(lines: DataFrame, sep: str = ";", header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Good lines as typed orders, and bad lines as ``file_path, line_number, line, reason``.

    Every data line lands in exactly one of the two.
    """
    judged = order_line_problems(lines, sep, header)
    good = judged.where(F.col("reason").isNull()).select(*ORDER_COLUMNS)
    bad = judged.where(F.col("reason").isNotNull()).select("file_path", "line_number", "line", "reason")
    return good, bad


def read_orders(
    spark,
    path: str,
    sep: str = ";",
    header: bool = True,
    mode: str = "PERMISSIVE",
    dated_only: bool = False,
    recursive: bool = True,
    whole_files: bool = True,
) -> DataFrame:
    """Typed orders from every order file under ``path`` (gzip or plain).

    Fields bind by position under the fixed order schema, split on ``sep``;
    ``header`` says whether each file starts with a header line. ``mode`` is
    ``PERMISSIVE``, ``DROPMALFORMED`` or ``FAILFAST`` (see
    :func:`parse_order_lines`). ``dated_only`` keeps only files named like
    ``pedidos-2025-03-14.csv.gz``; ``recursive=False`` reads only the files
    directly under ``path``; ``whole_files=False`` reads line by line, for
    files too large for one task's memory. A missing path raises before any
    job runs.
    """
    lines = read_landed_files(spark, path, recursive=recursive, whole_files=whole_files)
    if dated_only:
        lines = dated_files_only(lines, "pedidos")
    return parse_order_lines(lines, sep=sep, header=header, mode=mode)

"""Values that the strict feed parsers leave NULL although a person could read them.

Prices with a decimal comma, times written ``31/12/2025 18:30`` (taken as
UTC), amounts and outcomes sent as JSON strings, and fraud flags under the key
``fraude`` are recovered. Nothing else changes: a value that the parsers read
stays as it is, and any other text stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpay.functions.parsing import evaluated_once, parse_money_text, parse_timestamp_text
from orderpay.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS
from orderpay.sources.orders_feed import order_data_lines, typed_order_columns
from orderpay.sources.payments_feed import payment_data_lines, typed_payment_columns, with_parsed_json

DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
COMMA_MONEY = r"^-?[0-9]+,[0-9]+\z"
MONEY = r"^-?[0-9]+(\.[0-9]+)?\z"


def _time(text: Column) -> Column:
    """A day-first time as ``yyyy-MM-dd HH:mm:ss``, NULL if it isn't a valid one."""
    plain = F.when(text.rlike(DAY_FIRST), F.regexp_replace(text, DAY_FIRST, "$3-$2-$1 $4:00"))
    return F.when(parse_timestamp_text(plain).isNotNull(), plain)


def _missing(name: str, repaired: Column) -> Column:
    return F.when(F.col(name).isNull(), repaired).alias(f"_{name}")


def repaired_orders(lines: DataFrame) -> DataFrame:
    """Typed orders as the strict parser gives them, each with its line and, as text, its repairs (``_<column>``)."""
    price, time = (F.get("_fields", F.lit(ORDER_COLUMNS.index(c))) for c in ("valor_unitario", "data_criacao"))
    data = order_data_lines(lines).select("file_path", "line_number", "_fields", *typed_order_columns())
    money = parse_money_text(F.when(price.rlike(COMMA_MONEY), F.replace(price, F.lit(","), F.lit("."))))
    return data.select("*", _missing("valor_unitario", money.cast("string")), _missing("data_criacao", _time(time))).drop("_fields")


def repaired_payments(lines: DataFrame) -> DataFrame:
    """Typed payments as the strict parser gives them, each with its line and, as text, its repairs (``_<column>``)."""
    parsed = with_parsed_json(payment_data_lines(lines))
    texts = F.from_json("_text", "valor_pagamento STRING, status STRING, avaliacao_fraude STRING")
    data = evaluated_once(parsed, F.when(F.col("_json").isNotNull(), texts).alias("_raw"))
    data = data.select("file_path", "line_number", "_json", "_raw", *typed_payment_columns())
    amount, status, fraud = (F.col("_raw")[c] for c in ("valor_pagamento", "status", "avaliacao_fraude"))
    flags = F.from_json(fraud, "status_fraude STRING, fraude BOOLEAN")
    flag = F.when(F.col("avaliacao_fraude").isNotNull() & flags["status_fraude"].isNull(), flags["fraude"])
    return data.select(
        "*",
        _missing("valor_pagamento", parse_money_text(F.when(amount.rlike(MONEY), amount)).cast("string")),
        _missing("status", F.when(status.isin("true", "false"), status)),
        _missing("data_processamento", _time(F.col("_json")["data_processamento"])),
        F.when(F.col("avaliacao_fraude.status_fraude").isNull(), flag.cast("string")).alias("_status_fraude"),
    ).drop("_json", "_raw")


def repairs(feed: str, repaired: DataFrame) -> DataFrame:
    """One row for each repaired field: ``feed, file_path, line_number, field, repaired_value``."""
    fields = [c for c in repaired.columns if c.startswith("_")]
    each = F.array(*(F.struct(F.lit(c[1:]).alias("field"), F.col(c).alias("repaired_value")) for c in fields))
    return repaired.select(F.lit(feed).alias("feed"), "file_path", "line_number", F.inline(each)).where("repaired_value IS NOT NULL")


def with_repairs(repaired: DataFrame) -> DataFrame:
    """The typed table with the repaired values in their places."""
    types = dict(repaired.dtypes)

    def value(name: str) -> Column:
        if name == "avaliacao_fraude":
            flag = F.coalesce(F.col(name)["status_fraude"], F.col("_status_fraude").cast("boolean"))
            return F.when(F.col(name).isNotNull(), F.col(name).withField("status_fraude", flag)).alias(name)
        if f"_{name}" not in types:
            return F.col(name)
        text = F.col(f"_{name}")
        return F.coalesce(name, parse_timestamp_text(text) if types[name] == "timestamp" else text.cast(types[name])).alias(name)

    return repaired.select(*(value(c) for c in (ORDER_COLUMNS if "produto" in types else PAYMENT_COLUMNS)))

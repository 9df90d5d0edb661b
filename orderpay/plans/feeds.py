"""Audits of the landed feed files."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpay.functions.columns import calendar_date
from orderpay.functions.parsing import without_trailing_cr
from orderpay.schemas import ORDER_HEADER
from orderpay.sources.landed import dated_name, file_name
from orderpay.sources.payments_feed import payment_data_lines

BYTE_ORDER_MARK = "﻿"


def file_inventory(order_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """One row per landed file of either feed: lines, naming, header, arrival and lateness.

    One aggregation per feed, grouped by file, computes everything; the two
    small results are then appended.
    """

    def per_file(lines: DataFrame, feed: str) -> DataFrame:
        header = without_trailing_cr(F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, "")) == F.lit(ORDER_HEADER)
        files = lines.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("lines"),
            F.max(F.when(F.col("line_number") == 1, header)).alias("_header_ok"),
            F.max("arrived_at").alias("arrived_at"),
        )
        if feed == "pedidos":
            header_ok = F.coalesce("_header_ok", F.lit(False))
        else:
            header_ok = F.lit(None).cast("boolean")
        day_text = F.regexp_extract(file_name(F.col("file_path")), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
        file_day = F.when(day_text != "", F.try_to_timestamp(day_text, F.lit("yyyy-MM-dd")).cast("date"))
        return files.select(
            "file_path",
            F.lit(feed).alias("feed"),
            "lines",
            dated_name(F.col("file_path"), feed).alias("dated_name"),
            header_ok.alias("header_ok"),
            file_day.alias("file_day"),
            "arrived_at",
        ).withColumn(
            "days_late", F.datediff(calendar_date("arrived_at", "UTC"), F.col("file_day")).cast("int")
        )

    return per_file(order_lines, "pedidos").unionByName(per_file(payment_lines, "pagamentos"))


def feed_gaps(inventory: DataFrame) -> DataFrame:
    """Days between a source's first and last properly named file for which it has none.

    ``inventory`` is the result of :func:`file_inventory`. A source is the
    first folder of a path that starts with ``feed=``, and files outside such
    folders are one more. ``misnamed_files`` counts the files of that day
    whose names don't follow the pattern, which the dated readers leave out.
    """
    source = F.regexp_extract("file_path", r"(?:^|/)(feed=[^/]*)/", 1)
    files = inventory.where("file_day IS NOT NULL").select("feed", F.nullif(source, F.lit("")).alias("source"), "dated_name", F.col("file_day").alias("day"))
    span = files.where("dated_name").groupBy("feed", "source").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select("feed", "source", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).alias("good"), F.lit(0).alias("misnamed"))
    named = files.select("feed", "source", "day", F.col("dated_name").cast("int").alias("good"), (~F.col("dated_name")).cast("int").alias("misnamed"))
    # A day outside the span has only rows of misnamed files, so it counts none as expected.
    every = days.withColumn("expected", F.lit(1)).unionByName(named.withColumn("expected", F.lit(0)))
    sums = every.groupBy("feed", "source", "day").agg(*(F.sum(c).alias(c) for c in ("expected", "good", "misnamed")))
    return sums.where("expected > 0 AND good = 0").select("feed", "source", "day", F.col("misnamed").alias("misnamed_files"))


MALFORMED = ("", "malformed")
KEY_COUNTS = "key_path string, json_type string, lines long, first_seen long, last_seen long"
JSON_TYPES = {str: "string", bool: "boolean", float: "number", dict: "object", list: "array", type(None): "null"}


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def line_keys(text: str) -> set[tuple[str, str]]:
    """Path and JSON type of every key in a line, at any depth of objects."""
    try:
        line = json.loads(text, parse_int=float, parse_constant=_not_json)
    except (ValueError, RecursionError):
        line = None
    if not isinstance(line, dict):
        return {MALFORMED}
    found, inside = set(), [("", line)]
    while inside:
        lead, keys = inside.pop()
        for key, value in keys.items():
            path = lead + key.encode(errors="replace").decode()  # half a surrogate pair is no text
            found.add((path, JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                inside.append((path + ".", value))
    return found


def _counted_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lines in batches:
        counts: dict[tuple[str, str], list[int]] = {}
        for text, arrived in zip(lines["_text"], lines["arrived"], strict=True):
            for key in line_keys(text):
                seen = counts.setdefault(key, [0, arrived, arrived])
                seen[:] = seen[0] + 1, min(seen[1], arrived), max(seen[2], arrived)
        yield pd.DataFrame([(*key, *seen) for key, seen in counts.items()], columns=[c.split()[0] for c in KEY_COUNTS.split(", ")])


def payment_feed_keys(lines: DataFrame) -> DataFrame:
    """Every key and JSON type in the payment lines, with its number of lines and when it was first and last seen.

    No schema is assumed. Keys inside objects are led by their parents' keys
    and a dot; arrays are not entered, and of a repeated key the last counts.
    Lines that aren't one valid JSON object share the row ``'', malformed``.
    Lines are counted batch by batch before any shuffle. They are read in
    Python, as Spark's own types for free-form JSON refuse repeated keys.
    """
    texts = payment_data_lines(lines).select("_text", F.unix_micros("arrived_at").alias("arrived"))
    counts = texts.mapInPandas(_counted_keys, KEY_COUNTS)
    return counts.groupBy("key_path", "json_type").agg(
        F.sum("lines").alias("lines"), F.timestamp_micros(F.min("first_seen")).alias("first_seen"), F.timestamp_micros(F.max("last_seen")).alias("last_seen")
    )

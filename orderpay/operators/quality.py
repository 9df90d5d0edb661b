"""Data-quality audits: repeated deliveries, NULL profiles and rule checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderpay.schemas import BRAZIL_STATES


def duplicate_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Each distinct row that occurs twice or more, with its number of occurrences.

    Rows are equal when every column and nested field is equal, NULL equal to
    NULL; a NULL struct differs from a struct of NULL fields.
    """
    cols = df.columns
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(copies))
        .where(F.col(copies) >= 2)
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (a partial aggregate removes local repeats first)."""
    return df.distinct()


def _leaf_paths(schema: StructType, prefix: str = "") -> list[str]:
    paths = []
    for field in schema.fields:
        name = prefix + field.name
        paths.append(name)
        if isinstance(field.dataType, StructType):
            paths.extend(_leaf_paths(field.dataType, name + "."))
    return paths


def null_profile(df: DataFrame, nested: bool = False) -> DataFrame:
    """One row per column (and nested field when ``nested``): NULL count and total rows.

    A single scan computes all counts; a nested field counts as NULL when its
    struct is NULL.
    """
    paths = _leaf_paths(df.schema) if nested else list(df.columns)

    def value(path: str):
        parts = path.split(".")
        col = F.col(parts[0])
        for part in parts[1:]:
            col = col.getField(part)
        return col

    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        F.count_if(value(p).isNull()).alias(f"n{i}") for i, p in enumerate(paths)
    ]
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{p}', n{i}" for i, p in enumerate(paths))
    return counts.selectExpr(
        f"stack({len(paths)}, {stack}) AS (column_name, nulls)", "total_rows"
    ).select("column_name", F.col("nulls").cast("bigint"), "total_rows")


def order_rule_violations(orders: DataFrame, reasons: str = "reasons") -> DataFrame:
    """Order rows breaking at least one validity rule, with every broken rule in a fixed order."""
    rules = [
        ("missing_id", F.col("id_pedido").isNull()),
        ("bad_uf", F.col("uf").isNull() | ~F.col("uf").isin(BRAZIL_STATES)),
        ("bad_price", F.col("valor_unitario").isNull() | (F.col("valor_unitario") <= 0)),
        ("bad_quantity", F.col("quantidade").isNull() | (F.col("quantidade") <= 0)),
        ("missing_time", F.col("data_criacao").isNull()),
        ("missing_customer", F.col("id_cliente").isNull()),
    ]
    broken = reduce(lambda a, b: a | b, [cond for _, cond in rules])
    listed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return orders.where(broken).withColumn(reasons, listed)

"""Exact-size stratified random samples without sorting whole groups.

Every row gets a pseudo-random key from a seeded hash of its content, so the
sample depends only on the data and the seed, not on how Spark partitioned
it. Choosing the ``k`` smallest keys of a group is a uniform sample without
replacement. Where the ``k``-th key lies is found by counting: first in 1,024
equal ranges of keys, then in 1,024 parts of the one range that holds it.
Only the rows of that part, about a millionth of the group, are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpay.operators.skew import SALT, salted_join
from orderpay.storage import written_once

_UNIT = float(2**63)
RANGE_BITS = 10
MOST_BROADCAST_GROUPS = 100_000


def uniform_key(cols: list[Column], seed: int) -> Column:
    """A value in [0, 1) from a seeded 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.abs(h.cast("double")) / F.lit(_UNIT)).alias("_u")


def _cuts(counts: DataFrame, wanted: Column) -> DataFrame:
    """Per group, the part in which its ``wanted``-th key lies and how many keys of that part are needed."""
    before = F.sum("_n").over(Window.partitionBy("_g").orderBy("_part")) - F.col("_n")
    placed = counts.withColumn("_wanted", wanted).withColumn("_before", before)
    return placed.where("_before < _wanted AND _wanted <= _before + _n").select(
        "_g", F.col("_part").alias("_cut"), (F.col("_wanted") - F.col("_before")).alias("_need")
    )


def _attach(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Join each row with its group's cut: a few groups are broadcast, more are dealt with hot groups salted."""
    cuts = written_once(cuts, "sample-cuts")
    if cuts.count() <= MOST_BROADCAST_GROUPS:
        return rows.join(F.broadcast(cuts), "_g")
    return salted_join(cuts, rows, "_g").drop(SALT)


def stratified_sample(
    df: DataFrame,
    group: str,
    fraction: float,
    seed: int,
    hash_cols: list[Column] | None = None,
) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows of each group of ``n`` rows, chosen uniformly at random.

    ``hash_cols`` are the columns the random key is drawn from (all columns by
    default); rows equal in them are interchangeable, so which copy is taken
    does not change the sample. A NULL group is a group of its own.
    """
    cols = df.columns
    parts = 1 << (2 * RANGE_BITS)
    keyed = df.withColumn("_u", uniform_key(hash_cols or [F.col(c) for c in cols], seed)).select(
        "*",
        F.least(F.floor(F.col("_u") * parts), F.lit(parts - 1)).alias("_part"),
        F.to_json(F.struct(F.col(group).alias("g"))).alias("_g"),  # never NULL
    )
    keyed = written_once(keyed, "sample-rows")

    in_range = F.shiftright("_part", RANGE_BITS)
    ranges = keyed.groupBy("_g", in_range.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    size = F.sum("_n").over(Window.partitionBy("_g"))
    coarse = _attach(keyed.select("_g", "_part"), _cuts(ranges, F.ceil(size * F.lit(fraction)).cast("bigint")))
    fine = coarse.where(in_range == F.col("_cut")).groupBy("_g", "_part", "_need").agg(F.count(F.lit(1)).alias("_n"))
    tagged = _attach(keyed, _cuts(fine, F.col("_need")))

    below = tagged.where(F.col("_part") < F.col("_cut")).select(*cols)
    order = [F.col("_u")] + [F.col(c).asc_nulls_first() for c in cols if _orderable(df, c)]
    edge = tagged.where(F.col("_part") == F.col("_cut"))
    edge = edge.withColumn("_r", F.row_number().over(Window.partitionBy("_g").orderBy(*order)))
    return below.unionByName(edge.where(F.col("_r") <= F.col("_need")).select(*cols))


def _orderable(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() not in ("map",)

"""Joins that stay balanced when one key holds a large share of the rows.

One order can hold a large share of all payment attempts (a burst of card
tests). A plain shuffle join sends every row of that order to one task, and
the repeated key makes those rows compress so well that adaptive execution,
which measures compressed shuffle bytes, does not see the skew. So the
hot keys are found explicitly and salted:

1. ``hot_keys`` runs one aggregation over the large side: its row count and
   a frequent-items sketch (``approx_top_k``, kept per task and merged, so no
   rows are shuffled). A key is hot when its estimated rows exceed one task's
   fair share (all rows divided by ``partitions``); it gets as many salts as
   fair shares it holds. No more keys than tasks can exceed a fair share, so
   the table is small by construction and is broadcast. It is written once to
   the checkpoint folder, so both sides of the join see exactly the same
   keys and salts.
2. ``salted_join`` gives each large-side row of a hot key a salt from a hash of
   its columns and replicates the small side's rows of that key once per salt,
   then joins on (key, salt). Other keys keep salt 0 and are not replicated.
   The hot key's rows spread over as many tasks as it has salts.

The salt stays on the joined rows (``_salt``) so that a later sort can use it
to break ties between rows that are otherwise equal, which lets a range
partitioner split a hot key too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpay.storage import checkpoint_root

SALT = "_salt"
SALTS = "_salts"
MOST_TRACKED = 1_000_000  # the most that approx_top_k accepts

def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Keys of ``df`` holding more than one task's fair share of rows, with their salt counts.

    Returns ``key, _salts`` (NULL excluded). No more keys than partitions can
    exceed a fair share, so the sketch reports that many and tracks enough
    items to place each of them.
    """
    parts = partitions or _partitions(df)
    tracked = min(MOST_TRACKED, max(10_000, 20 * parts))
    sketch = F.call_function("approx_top_k", F.col(key), F.lit(min(parts, tracked)), F.lit(tracked))
    stats = df.agg(F.count(F.lit(1)).alias("_n"), sketch.alias("_top"))
    items = stats.select("_n", F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias(key), F.col("_t.count").alias("_est"), "_n"
    )
    fair = F.col("_n") / F.lit(parts)
    return items.where(F.col(key).isNotNull() & (F.col("_est") > fair)).select(
        key, F.least(F.lit(parts), F.ceil(F.col("_est") / fair)).cast("int").alias(SALTS)
    )


def fixed(hot: DataFrame) -> DataFrame:
    """The hot-key table written once to the checkpoint folder and read from there.

    Both sides of a salted join must see the same keys and salt counts. The
    sketch's estimates can differ between two computations (partial sketches
    merge in arrival order), so the table is materialized once rather than
    trusted to be computed once. It holds at most one row for each partition.
    """
    checkpoint_root(hot.sparkSession)
    return hot.checkpoint()


def _salt_large(large: DataFrame, key: str, hot: DataFrame, salt_from: list[Column] | None) -> DataFrame:
    cols = salt_from or [F.col(c) for c in large.columns]
    tagged = large.join(F.broadcast(hot), key, "left")
    # Rows without a key match nothing and may go anywhere, so they are spread over all tasks.
    salts = F.when(F.col(key).isNull(), F.lit(_partitions(large))).otherwise(F.coalesce(SALTS, F.lit(1)))
    salt = F.pmod(F.xxhash64(*cols), salts)
    return tagged.withColumn(SALT, salt.cast("int")).drop(SALTS)


def _replicate_small(small: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    tagged = small.join(F.broadcast(hot), key, "left")
    salts = F.when(F.col(SALTS).isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col(SALTS) - 1))
    return tagged.withColumn(SALT, F.explode(salts)).drop(SALTS)


def salted_join(
    small: DataFrame,
    large: DataFrame,
    key: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    salt_from: list[Column] | None = None,
) -> DataFrame:
    """Join ``small`` and ``large`` on ``key``, spreading the large side's hot keys over several tasks.

    ``how`` is ``inner`` (columns: key, small's, large's, ``_salt``),
    ``large_left`` (every large row, with small's columns where the key
    matches, and ``_salt``) or ``large_anti`` (large rows whose key is absent
    from small, large's columns only). ``salt_from`` are the large-side columns hashed into the salt (all
    by default). NULL keys never match and should be removed before.
    """
    hot = fixed(hot_keys(large, key) if hot is None else hot)
    salted = _salt_large(large, key, hot, salt_from)
    replicated = _replicate_small(small, key, hot)
    if how == "inner":
        return replicated.join(salted, [key, SALT], "inner")
    if how == "large_left":
        return salted.join(replicated, [key, SALT], "left")
    if how == "large_anti":
        return salted.join(replicated.select(key, SALT), [key, SALT], "left_anti").drop(SALT)
    raise ValueError(f"unsupported join type {how}")

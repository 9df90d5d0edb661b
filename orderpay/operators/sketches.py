"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Each runs in one pass with small per-task state, so the shuffle carries
sketches rather than rows:

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``); with
  ``lg_k=14`` the relative standard error is about 0.8%, and small groups are
  counted exactly because the sketch keeps individual hashes until it fills;
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``),
  whose rank error is ``1/accuracy``;
* heavy hitters use a frequent-items sketch (``approx_top_k``) whose error
  is a small, fixed fraction of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, value: str, alias: str, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per ``group`` (NULL group kept), as DOUBLE.

    The sketch would skip empty text, so it gets hashes of the values.
    """
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)).cast("double").alias(alias)
    )


def approx_quantiles(
    df: DataFrame,
    group: str,
    value,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    names: tuple[str, ...] = ("p50", "p90", "p99"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: number of non-NULL values and approximate quantiles (each an actual value)."""
    v = value if not isinstance(value, str) else F.col(value)
    kept = df.select(F.col(group), v.alias("_v")).where(F.col("_v").isNotNull())
    q = F.percentile_approx("_v", list(quantiles), accuracy)
    agg = kept.groupBy(group).agg(F.count(F.lit(1)).alias("values_n"), q.alias("_q"))
    return agg.select(
        group,
        "values_n",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)],
    )


def heavy_hitters(
    df: DataFrame, key: str, report_share: float = 0.0075, tracked: int = 65_536
) -> DataFrame:
    """Keys holding a large share of all rows, found in one pass over ``key``.

    A frequent-items sketch (``approx_top_k``) is kept per task and merged,
    so only sketches are shuffled. With ``tracked`` counters a key's estimate
    is off by at most about ``3.5 / tracked`` of all rows (0.005% by
    default). Keys whose estimate reaches ``report_share`` of the rows are
    returned as ``key, estimate, share, total_rows``; with the defaults every
    key holding 1% of the rows is returned and none holding less than 0.75%.
    """
    top = min(tracked, int(1 / report_share) + 1)  # no more keys can hold that share
    sketch = F.call_function("approx_top_k", F.col(key), F.lit(top), F.lit(tracked))
    stats = df.agg(F.count(F.lit(1)).alias("total_rows"), sketch.alias("_top"))
    items = stats.select("total_rows", F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("key"), F.col("_t.count").cast("double").alias("estimate"), "total_rows"
    )
    return items.where(
        F.col("key").isNotNull() & (F.col("estimate") >= F.col("total_rows") * F.lit(report_share))
    ).select("key", "estimate", (F.col("estimate") / F.col("total_rows")).alias("share"), "total_rows")

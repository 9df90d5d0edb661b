"""Running totals over time, for owners of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def totals_before(changes: DataFrame, by: str, at: str, values: list[str], keep: Sequence[str] = ()) -> DataFrame:
    """For every distinct ``by``, ``at`` (microseconds) and ``keep``, the sum of each value over that owner's earlier rows.

    Rows at the same time don't count for each other; without any earlier row
    a sum is 0. Rows without owner or time take no part. ``keep`` names columns
    to return with the totals, so that no join has to look them up again.

    One owner may hold a large share of all rows, so nothing is sorted by
    owner alone: the total before a time is that of all earlier hours plus
    that of its own hour so far. An owner has at most one row for each hour in
    the first part.
    """
    # Dealt by owner and hour, the rows of a time, an hour and its window are all together. Spark shuffles them once for both
    # parts below if these ask for the same rows, so the rows that a join on the hour would drop are dropped before.
    hour = F.floor(F.col(at) / HOUR)
    dealt = changes.select(by, at, *keep, *values).withColumn("_hour", hour).where(F.col(by).isNotNull() & F.col("_hour").isNotNull())
    times = dealt.repartition(by, "_hour").groupBy(by, "_hour", at, *keep).agg(*(F.sum(v).alias(v) for v in values))

    def before(*owner: str, order: str) -> dict:
        window = Window.partitionBy(*owner).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
        return {v: F.coalesce(F.sum(v).over(window), F.lit(0)) for v in values}

    hours = times.groupBy(by, "_hour").agg(*(F.sum(v).alias(v) for v in values))
    hours = hours.select(by, "_hour", *(total.alias(f"_{v}") for v, total in before(by, order="_hour").items()))
    within = times.select(by, "_hour", at, *keep, *(total.alias(v) for v, total in before(by, "_hour", order=at).items()))
    return within.join(hours, [by, "_hour"]).select(by, at, *keep, *((F.col(v) + F.col(f"_{v}")).alias(v) for v in values))

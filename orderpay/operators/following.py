"""The next later row of the same owner, for owners of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def next_later(events: DataFrame, candidates: DataFrame | Column, by: str, time: str, value: str, keep: Sequence[str] = ()) -> DataFrame:
    """For every distinct ``by``, ``time`` and ``keep`` of ``events``, the first candidate of the same owner strictly later.

    Returns ``by``, ``time``, ``keep``, ``next_time`` and ``next_<value>``, the least
    ``value`` if several candidates share that time, or NULLs if there is
    none. Rows without owner or time take no part. ``keep`` names columns of the
    events to return with what follows, so that no join has to look them up again.
    ``candidates`` is a table, or a condition if some of the events are the candidates.

    One owner may hold a large share of all rows, so nothing is sorted by
    owner alone: times are compared within an hour, and an event with no
    candidate later in its hour takes the first of the next hour that has one.
    An owner has at most one row for each hour in that second step.
    """
    at = F.unix_micros(time)
    found = F.struct(at.alias("at"), F.col(value).alias("value"))
    if isinstance(candidates, Column):
        both = events.select(by, at.alias("_at"), *keep, F.lit(True).alias("_asks"), F.when(candidates, found).alias("_found"))
    else:
        both = events.select(by, at.alias("_at"), *keep, F.lit(True).alias("_asks")).unionByName(
            candidates.select(by, at.alias("_at"), F.lit(False).alias("_asks"), found.alias("_found")), allowMissingColumns=True
        )
    both = both.withColumn("_hour", F.floor(F.col("_at") / HOUR)).where(F.col(by).isNotNull() & F.col("_hour").isNotNull())
    # Dealt by owner and hour, the rows of a time, an hour and its window are all together. Spark shuffles them once for both
    # steps below if these ask for the same columns, so all but the candidate are grouped by.
    both = both.repartition(by, "_hour").groupBy(by, "_hour", "_at", "_asks", *keep).agg(F.min("_found").alias("_found"))

    def later(*owner: str, order: str):
        """The least candidate of all rows behind the present one; counted from the end, each row is read once."""
        window = Window.partitionBy(*owner).orderBy(F.desc(order)).rangeBetween(Window.unboundedPreceding, -1)
        return F.min("_found").over(window)

    hours = both.groupBy(by, "_hour").agg(F.min("_found").alias("_found"))
    hours = hours.select(by, "_hour", later(by, order="_hour").alias("_afterwards"))
    within = both.withColumn("_next", later(by, "_hour", order="_at")).where("_asks")
    joined = within.join(hours, [by, "_hour"]).withColumn("_next", F.coalesce("_next", "_afterwards"))
    return joined.select(
        by, F.timestamp_micros("_at").alias(time), *keep,
        F.timestamp_micros("_next.at").alias("next_time"), F.col("_next.value").alias(f"next_{value}"),
    )

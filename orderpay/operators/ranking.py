"""Top-k rankings.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge. A per-group top-k is a ``row_number`` window with a
``<= k`` filter, which Spark plans with a partial ``WindowGroupLimit`` before
the shuffle, so each task sends at most k rows per group. Scores by rank need
only the few values at which a score begins, so they sort no more than those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 100_000  # a sketched share is off by at most 1 / SKETCH_ACCURACY
MARGIN = 10 / SKETCH_ACCURACY


def _ranking_order(value: str, key: str):
    return [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_first()]


def top_k(df: DataFrame, value: str = "valor_total", key: str = "id_cliente", k: int = 10) -> DataFrame:
    """The k rows with the largest ``value`` (NULLs last), ties broken by ``key`` ascending, NULL first."""
    return df.orderBy(*_ranking_order(value, key)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: str,
    value: str = "valor_total",
    key: str = "id_cliente",
    k: int = 10,
    rank: str = "rank",
) -> DataFrame:
    """Ranks 1..k of ``value`` within each ``group``, with the same order and tie rule as :func:`top_k`."""
    window = Window.partitionBy(group).orderBy(*_ranking_order(value, key))
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)


def rank_score(df: DataFrame, value: Column, parts: int = 5) -> Column:
    """Score from 1 to ``parts`` of each row by how many rows of ``df`` have a strictly lower ``value``.

    A row with b of all n rows below it scores 1 plus the whole part of
    ``parts * b / n``; NULL is lower than any value. Scores are exact, though
    no task sorts all rows: a sketch brackets the value at which each score
    begins, and only the few values inside a bracket are put in order. ``df``
    is read several times, so pass a written table.
    """
    near = value.cast("double")
    rows, known = df.agg(F.count(F.lit(1)), F.count(value)).first()
    # A score begins above the value at this place among the known ones.
    places = [-(-rows * k // parts) - (rows - known) for k in range(1, parts)]
    score = F.lit(1) + sum((value.isNotNull().cast("int") for place in places if place <= 0), F.lit(0))
    places = [place for place in places if place > 0]
    if not places:
        return score.cast("int")

    shares = [min(1.0, max(0.0, place / known + side)) for place in places for side in (-MARGIN, MARGIN)]
    cuts = df.agg(F.percentile_approx(near, shares, SKETCH_ACCURACY)).first()[0]
    brackets = list(zip(cuts[::2], cuts[1::2], strict=True))
    below = df.agg(*(F.count_if(near < low) for low, _ in brackets)).first()
    inside = F.array_compact(F.array(*(F.when(near.between(*bracket), i) for i, bracket in enumerate(brackets))))
    values = df.select(value.alias("value"), F.explode(inside).alias("i")).groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))
    reached = F.sum("n").over(Window.partitionBy("i").orderBy("value")) + F.array(*(F.lit(n) for n in below))[F.col("i")]
    wanted = F.array(*(F.lit(place) for place in places))[F.col("i")]
    starts = values.withColumn("enough", reached >= wanted).where("enough").groupBy("i").agg(F.min("value").alias("value")).collect()
    return (score + sum((F.coalesce(value > F.lit(start.value), F.lit(False)).cast("int") for start in starts), F.lit(0))).cast("int")

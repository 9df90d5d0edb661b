"""Steps that several corpus operators share: cutting lineage, gapless numbering, linked groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpay.storage import checkpoint_root, work_path

ROWS_PER_TASK = 20_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`saved`, as a compressed table, for what is large."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def packed(df: DataFrame, **extra: Column) -> DataFrame:
    """All columns of ``df`` inside one, ``row``, beside ``extra``, so that no name can clash with theirs."""
    return df.select(F.struct("*").alias("row"), *(c.alias(name) for name, c in extra.items()))


def with_fields(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """``df`` with the named fields of the struct ``result``, in place of columns of the same names or behind the others."""
    both = packed(df, result=result)
    columns = [*df.columns, *(n for n in names if n not in df.columns)]
    return both.select(*(F.col("result" if c in names else "row").getField(c).alias(c) for c in columns))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, even where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def in_bucket(buckets: int, *cols: Column | str) -> Column:
    """A bucket from 0 to ``buckets - 1``, decided by the hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def file_places(docs: DataFrame) -> DataFrame:
    """``row``, a document with all its columns, and ``place``, its number from 0 in the files it was read from, in their order."""
    row, file = F.struct(*docs.columns).alias("row"), F.col("_metadata.file_name")
    rows = docs.select(row, file.alias("file"), F.col("_metadata.row_index").alias("place"))
    before = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = docs.select(file.alias("file")).groupBy("file").count()
    starts = files.select("file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return rows.join(starts, "file").select("row", (F.col("start") + F.col("place")).alias("place"))


def numbered(df: DataFrame, by: str, order: list[str], rows: int, name: str, bucket: Column | None = None) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each value of ``by``.

    A group may hold most of the rows, so no task sees it whole: rows are
    dealt into hash buckets of about ``ROWS_PER_TASK``, numbered inside their
    bucket, and moved up by the sizes of the buckets before it. ``by`` must
    not be NULL; ``order`` decides the bucket and the order inside it. Numbers
    follow ``order`` itself if ``bucket`` names stretches of it.
    """
    dealt = df.withColumn("_bucket", in_bucket(rows // ROWS_PER_TASK + 1, *order) if bucket is None else bucket)
    before = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(by, "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(by, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(by, "_bucket").orderBy(*order)
    return (
        dealt.join(starts, [by, "_bucket"])
        .withColumn(name, F.col("_start") + F.row_number().over(inside) - 1)
        .drop("_bucket", "_start")
    )


def _toward_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the least node among them and itself."""
    least = links.groupBy("a").agg(F.min("b").alias("_least"))
    least = least.select("a", F.least("a", "_least").alias("_least"))
    moved = links.join(least, "a")
    if larger_only:
        return moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
    moved = moved.select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.union(least.toDF("a", "b")).where("a > b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected groups of the undirected links ``(a, b)``: one row ``(node, least)`` for each linked node.

    Alternates two rewirings, each a grouped minimum and a join: larger
    neighbours are pointed at a node's least neighbour, then smaller ones.
    The links settle into stars around the least node of each group in a
    number of passes that grows with the logarithm of the longest chain.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = saved(_toward_least(_toward_least(both, larger_only=True), larger_only=False))
        total = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == state:
            break
        state = total
    return links.select(F.col("a").alias("node"), F.col("b").alias("least")).union(
        links.select(F.col("b"), F.col("b")).distinct()
    )


def sampled(rows: DataFrame, by: str, most: int) -> DataFrame:
    """About ``most`` rows for each value of ``by`` or all if it has fewer, chosen by a hash of all columns.

    There should be few values of ``by``, such as languages or labels. Each
    gets its share however large the table is. Equal rows are chosen together.
    """
    shares = rows.groupBy(by).agg((F.lit(float(most)) / F.count(F.lit(1))).alias("_share"))
    place = F.shiftrightunsigned(F.xxhash64(*rows.columns), 11) / F.lit(float(2**53))  # from 0 to 1
    return rows.join(F.broadcast(shares), by).where(place < F.col("_share")).drop("_share")

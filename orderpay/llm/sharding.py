"""Shards of equal size that keep linked documents together.

Labels (shards) spread along links: in every round a document moves to the
shard where most documents that it is linked with already are. A shard takes
only as many as leave it, and more for unlinked documents that it gives away;
those fill the places that have become free elsewhere. So shards start out with equal counts and keep them,
while fewer and fewer links are cut.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpay.llm.tables import ROWS_PER_TASK, numbered, saved


def _constant(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def _interval(place: Column, sizes: list[int]) -> Column:
    """Which of the consecutive intervals with these ``sizes`` holds ``place``, from 0."""
    ends = _constant(list(accumulate(sizes)))
    return F.size(F.filter(ends, lambda end: end <= place))


def _homes(items: DataFrame, shards: int, capacity: int, turn: int) -> DataFrame:
    """For every link the shards that should hold it: where most of it is, and more if one can't hold it.

    Ties fall differently at every ``turn``, so that rows whose way was barred may be met from the other side.
    """
    there = items.where("_linked").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    best = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), F.xxhash64("link", "shard", F.lit(turn)).alias("tie"), "shard")))
    needed = F.ceil(F.sum("n") / capacity).cast("int")
    return there.groupBy("link").agg(F.slice(best, F.lit(1), F.least(needed, F.lit(shards))).getField("shard").alias("_homes"))


def _quotas(wanted: list[list[int]], free: list[int]) -> list[list[int]]:
    """How many of those that want from one shard to another may move, so that no shard gains more rows than it has free ones to give away.

    Starts with all and turns the surplus of overfull shards back, first to
    those shards that have the most room for them, until none is overfull.
    """
    shards = range(len(free))
    quotas = [list(row) for row in wanted]
    room = [free[s] + sum(quotas[s]) - sum(quotas[a][s] for a in shards) for s in shards]
    while min(room, default=0) < 0:
        full = room.index(min(room))
        for a in sorted(shards, key=lambda s: -room[s]):
            back = min(-room[full], quotas[a][full])
            quotas[a][full] -= back
            room[full] += back
            room[a] -= back
    return quotas


def _round(items: DataFrame, rows: int, shards: int, turn: int) -> tuple[DataFrame, int]:
    """One round of moves; returns the items with new shards, and how many followed their links."""
    settled = items.join(_homes(items, shards, -(-rows // shards), turn), "link", "left")
    wanted = F.when(
        F.col("_linked") & ~F.array_contains("_homes", F.col("shard")),
        F.element_at("_homes", (F.pmod("_order", F.size("_homes")) + 1).cast("int")),
    )
    # Queues: one for each pair of shards between which rows want to move, one for the free rows of each shard, and one for all others.
    pairs = shards * shards
    free = F.when(~F.col("_linked"), pairs + F.col("shard"))
    queue = F.coalesce(F.col("shard") * shards + wanted, free, F.lit(pairs + shards)).cast("int")
    queued = saved(numbered(settled.withColumn("_queue", queue).drop("_homes"), "_queue", ["_order"], rows, "_place"))

    waiting = {r["_queue"]: r["count"] for r in queued.groupBy("_queue").count().collect()}
    quotas = _quotas(
        [[waiting.get(a * shards + b, 0) for b in range(shards)] for a in range(shards)], [waiting.get(pairs + s, 0) for s in range(shards)]
    )
    came, left = [sum(column) for column in zip(*quotas, strict=True)], [sum(row) for row in quotas]
    surplus = [max(0, c - x) for c, x in zip(came, left, strict=True)]
    lack = [max(0, x - c) for c, x in zip(came, left, strict=True)]
    before = [0, *accumulate(surplus)][:shards]
    moving = [*(n for row in quotas for n in row), *surplus, 0]
    moves = F.col("_place") < F.element_at(_constant(moving), F.col("_queue") + 1)
    filled = _interval(F.element_at(_constant(before), (F.col("shard") + 1).cast("int")) + F.col("_place"), lack)
    target = F.when(F.col("_queue") < pairs, F.col("_queue") % shards).otherwise(filled)
    moved = queued.withColumn("shard", F.when(moves, target).otherwise(F.col("shard")).cast("int"))
    return moved.drop("_queue", "_place"), sum(came)


def linked_shards(items: DataFrame, shards: int, order: list[str], rounds: int = 8) -> DataFrame:
    """Give every row a ``shard`` and a ``slot`` in it, so that equal values of ``link`` meet.

    The numbers of rows of any two shards differ by one at most, and slots
    run from 0 without gaps. A link that is too large for one shard gets as
    few as it needs. Rows with a NULL ``link`` are free to go anywhere.
    ``order`` names columns that tell rows apart; equal rows may trade places.
    Rounds end early when no row moves.
    """
    rows = items.count()
    sizes = items.groupBy("link").agg(F.count(F.lit(1)).alias("_size"))
    known = items.join(sizes, "link", "left").withColumn("_linked", F.coalesce(F.col("_size") > 1, F.lit(False)))
    known = known.drop("_size").withColumn("_order", F.xxhash64(*order)).withColumn("_all", F.lit(0))
    known = numbered(known, "_all", ["_order"], rows, "_place")
    state = saved(known.withColumn("shard", (F.col("_place") % shards).cast("int")).drop("_all", "_place"))
    for turn in range(rounds):
        state, moved = _round(state, rows, shards, turn)
        if not moved:
            break
    return numbered(state, "shard", ["_order"], rows, "slot").drop("_linked", "_order")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Spread documents over shards, equal texts together as far as even counts allow.

    Returns one row for each row of ``docs``: ``doc_id``, ``size`` (UTF-8
    bytes of the text and 8 more), ``text_crc32``, ``shard`` and ``slot``. A
    NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    items = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"),
    )
    return linked_shards(items, shards, ["doc_id", "link"]).drop("link")


def sharded_in_order(placed: DataFrame, shards: int = 24) -> DataFrame:
    """Documents with all their columns and their ``shard`` and ``slot``, equal texts together as far as even counts allow.

    ``placed`` holds documents as ``row`` and their ``place`` in the training
    order, a different number for each. The slots of a shard follow that order.
    """
    items = placed.select("place", F.xxhash64(F.coalesce("row.text", F.lit(""))).alias("link"))
    found = linked_shards(items, shards, ["place"]).select("place", "shard")
    found = numbered(found, "shard", ["place"], 0, "slot", F.floor(F.col("place") / ROWS_PER_TASK))
    names = [c for c in placed.schema["row"].dataType.names if c not in ("shard", "slot")]
    return placed.join(found, "place").select(*(F.col("row").getField(c).alias(c) for c in names), "shard", "slot")

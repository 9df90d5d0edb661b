"""A training order in which every source keeps its target weight at every moment.

The documents of a source are dealt into blocks. The i-th block of a source
with weight w may not start before time (i - 1) / w and must be done by time
i / w, both rounded outwards; one block is placed at each moment, among those
released the one with the earliest deadline. Then no source is ever a whole
block ahead of or behind its weight. Weights are multiples of one slot of a
period, after which the same pattern repeats, so one period is planned
and all documents look up their places in it.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpay.llm.tables import numbered, packed

LEAST_PERIOD = 1000
LONG_PERIOD = 1_000_000
LEAST_SLOTS = 10
BLOCK = 16


def period_for(weights: dict[str, float]) -> int:
    """Slots enough to give the smallest weight ``LEAST_SLOTS``, so that rounding bends no weight by more than a tenth.

    Beyond ``LONG_PERIOD`` slots, ten for each source have to do.
    """
    smallest = min((w for w in weights.values() if w > 0), default=1)
    wanted = -(-LEAST_SLOTS * sum(weights.values()) // smallest)
    return int(max(LEAST_PERIOD, min(wanted, max(LONG_PERIOD, LEAST_SLOTS * len(weights)))))


def slots_by_weight(weights: dict[str, float], period: int) -> dict[str, int]:
    """Whole slots of the period for each source, ``period`` in all: its weight rounded, but at least one."""
    if len(weights) > period:
        raise ValueError(f"{len(weights)} sources don't fit into a period of {period} slots")
    slots: dict[str, int] = {}
    left, total = period, sum(weights.values())
    rising = sorted(weights, key=lambda s: (weights[s], s))
    for source in rising:
        if weights[source] * left >= total:
            break
        slots[source] = 1
        left, total = left - 1, total - weights[source]
    exact = {s: weights[s] / total * left for s in rising[len(slots) :]}
    slots |= {s: int(x) for s, x in exact.items()}
    rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))
    for source in rest[: period - sum(slots.values())]:
        slots[source] += 1
    return slots


def one_period(slots: dict[str, int]) -> dict[str, list[int]]:
    """The moments at which each source has its blocks, by earliest deadline among the released."""
    period = sum(slots.values())
    moments: dict[str, list[int]] = {s: [] for s in slots}
    waiting = [(0, s) for s in sorted(slots)]
    released: list[tuple[int, str]] = []
    for moment in range(period):
        while waiting and waiting[0][0] <= moment:
            source = heapq.heappop(waiting)[1]
            done = len(moments[source]) + 1
            heapq.heappush(released, (-(-done * period // slots[source]), source))
        source = heapq.heappop(released)[1]
        moments[source].append(moment)
        if len(moments[source]) < slots[source]:
            heapq.heappush(waiting, (len(moments[source]) * period // slots[source], source))
    return moments


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, flatten: float = 0.9, most_epochs: int = 4) -> DataFrame:
    """Place every document in the mixture, and some again, so that sources meet their weights.

    ``weights`` gives the target weight of every source of ``docs``, None
    standing for a NULL source. By default it is the number of documents of
    the source to the power ``flatten``, which raises small sources. Every
    document is placed at least once. Sources that would run out before the
    last one start again, up to ``most_epochs`` times in all.

    Returns ``row`` (a document with all its columns), ``epoch`` (from 0),
    ``block`` (the moment, counted over all sources) and ``place`` in the
    block; sorting by the last two gives the training order. No documents
    give no rows.
    """
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit("no source"))
    keyed = packed(docs, source=source, key=F.xxhash64("doc_id", "text"))
    sizes = {r["source"]: r["count"] for r in keyed.groupBy("source").count().collect()}
    if weights is None:
        targets = {s: n**flatten for s, n in sizes.items()}
    else:
        targets = {("no source" if s is None else f"={s}"): w for s, w in weights.items()}
        targets = {s: targets[s] for s in sizes}
    period = period_for(targets)
    slots = slots_by_weight(targets, period) if sizes else {}
    moments = one_period(slots)
    blocks = {s: -(-n // BLOCK) for s, n in sizes.items()}
    ends = [divmod(blocks[s] - 1, slots[s]) for s in sizes]
    end = max((turn * period + moments[s][k] for s, (turn, k) in zip(sizes, ends, strict=True)), default=0)

    spark = docs.sparkSession
    turns = {s: end // period * slots[s] + bisect_right(moments[s], end % period) for s in sizes}
    plan = [(s, k, blocks[s], slots[s], min((turns[s] - 1) // blocks[s], most_epochs - 1)) for k, s in enumerate(sizes)]
    plan = F.broadcast(spark.createDataFrame(plan, "source string, source_number int, blocks long, slots long, last_epoch int"))
    schedule = spark.createDataFrame([(k, moments[s][: turns[s]]) for k, s in enumerate(sizes)], "source_number int, moments array<int>", verifySchema=False)
    schedule = F.broadcast(schedule.select("source_number", F.posexplode("moments").alias("slot", "moment")))
    rows = sum(sizes.values())
    placed = numbered(keyed, "source", ["key"], rows, "number").join(plan, "source")
    own = F.floor(F.col("number") / BLOCK)
    times = placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("last_epoch"))))
    times = times.withColumn("turn", own + F.col("epoch") * F.col("blocks"))
    times = times.withColumn("slot", (F.col("turn") % F.col("slots")).cast("int")).join(schedule, ["source_number", "slot"])
    return times.select(
        "row", "epoch",
        (F.floor(F.col("turn") / F.col("slots")) * period + F.col("moment")).alias("block"),
        (F.col("number") % BLOCK).cast("int").alias("place"),
    ).where(F.col("block") <= end)


def in_training_order(docs: DataFrame) -> DataFrame:
    """The mixture as documents with all their columns, sorted so that files hold them in training order."""
    return mix(docs).orderBy("block", "place").select("row.*")

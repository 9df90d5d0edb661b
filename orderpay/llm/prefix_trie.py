"""A prefix trie of conversations: which opening turns they share, and what sharing them saves.

Every conversation becomes a path of turn digests. Sorted paths lie next to
those with which they share most, so the depths that neighbours share hold the
whole trie. Slices of the sorted paths are worked on apart: from the deepest
to the shallowest shared depth, neighbours are united, and every union makes a
branching node. Only nodes that reach beyond their slice are brought together
afterwards.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpay.llm.tables import saved, stored

DIGEST = 16  # bytes of the path for each turn
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PART_NODES = "part int, node binary, parent binary, depth long, conv_id long, parent_conv_id long, outside boolean, " + ", ".join(
    f"{c} long" for c in COUNTS
)


def path_node(path: Column) -> Column:
    """The key of the node to which a path leads."""
    return F.unhex(F.md5(path))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` and ``words`` (of each turn) of every conversation.

    A path holds a 128-bit digest for each turn, over role and text, in the
    order of ``turn``, NULL first. Turns with the same number are ordered by
    their digests. NULL roles and texts count as empty, and turns without a
    ``conv_id`` belong to no conversation. ``conversations`` names in its
    column ``conv_id`` further ones that may have no turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("late"), "turn", digest.alias("digest"), words.alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two paths share; -1 if there is no other path."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low * DIGEST : middle * DIGEST] == b[low * DIGEST : middle * DIGEST] else (low, middle - 1)
    return low


class Forest:
    """The nodes of one slice of sorted, different paths, with what the slice knows about them.

    ``before`` and ``after`` are the depths shared with the paths next to the
    slice. A node that began in an earlier slice is counted there.
    """

    def __init__(self, paths: pd.DataFrame, before: int, after: int) -> None:
        self.paths, self.words, self.before, self.after = paths["path"].tolist(), paths["words"].tolist(), before, after
        self.depth: list[int] = []
        self.first: list[int] = []
        self.last: list[int] = []
        self.parent: list[int] = []
        self.least: list[int] = []
        self.counts: list[list[int]] = []  # as COUNTS
        shared = [shared_turns(a, b) for a, b in zip(self.paths, self.paths[1:], strict=False)]
        for k, (conv_id, n, beyond) in enumerate(zip(paths["conv_id"], paths["n_convs"], [*shared, after], strict=True)):
            depth = len(self.paths[k]) // DIGEST
            self._add(depth, k, k, conv_id, [n, 0, int(beyond < depth), 0])
        self._unite(shared)

    def _add(self, depth: int, first: int, last: int, least: int, counts: list[int]) -> int:
        self.depth.append(depth)
        self.first.append(first)
        self.last.append(last)
        self.parent.append(-1)
        self.least.append(least)
        self.counts.append(counts)
        return len(self.depth) - 1

    def begins_here(self, node: int) -> int:
        return int(self.first[node] > 0 or self.depth[node] > self.before)

    def reaches_outside(self, node: int) -> bool:
        return not self.begins_here(node) or (self.last[node] == len(self.paths) - 1 and self.depth[node] <= self.after)

    def _finish(self, node: int) -> None:
        """Add the node's own savings, now that all its conversations are known."""
        if self.depth[node]:
            counts = self.counts[node]
            counts[3] += int(self.words[self.first[node]][self.depth[node] - 1]) * (counts[0] - self.begins_here(node))

    def _lifted(self, node: int, depth: int) -> int:
        """The node above at ``depth``, with all between."""
        while self.depth[node] > depth:
            self._finish(node)
            n, _, leaves, tokens = self.counts[node]
            above = self._add(self.depth[node] - 1, self.first[node], self.last[node], self.least[node], [n, self.begins_here(node), leaves, tokens])
            self.parent[node] = above
            node = above
        return node

    def _unite(self, shared: list[int]) -> None:
        """Unite neighbours from the deepest shared depth to the shallowest; ``tops`` holds the top node of each group of paths."""
        groups, tops = list(range(len(self.paths))), list(range(len(self.paths)))

        def group(k: int) -> int:
            while groups[k] != k:
                groups[k] = groups[groups[k]]
                k = groups[k]
            return k

        for k in sorted(range(len(shared)), key=lambda k: -shared[k]):
            left, right = group(k), group(k + 1)
            top, child = self._lifted(tops[left], shared[k]), self._lifted(tops[right], shared[k] + 1)
            self._finish(child)
            self.parent[child] = top
            n, _, leaves, tokens = self.counts[child]
            own = self.counts[top]
            self.counts[top] = [own[0] + n, own[1] + self.begins_here(child), own[2] + leaves, own[3] + tokens]
            self.last[top] = self.last[child]
            self.least[top] = min(self.least[top], self.least[child])
            groups[right], tops[left] = left, top
        self._finish(self._lifted(tops[group(0)], 0))

    def keys(self) -> list[bytes]:
        """The key of every node: the digest of the path that leads to it."""
        starts: dict[tuple[int, int], bytes] = {}
        wanted = set(zip(self.first, self.depth, strict=True))
        for k, path in enumerate(self.paths):
            running = hashlib.md5(usedforsecurity=False)
            for depth in range(len(path) // DIGEST + 1):
                if (k, depth) in wanted:
                    starts[k, depth] = running.digest()
                running.update(path[depth * DIGEST : (depth + 1) * DIGEST])
        return [starts[at] for at in zip(self.first, self.depth, strict=True)]


def _slice_nodes(paths: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """All nodes of one slice; ``edges`` holds the path before it and the one after it."""
    paths = paths.sort_values("path", ignore_index=True)
    before, after = edges.iloc[0][["before", "after"]]
    forest = Forest(paths, shared_turns(before, paths["path"].iloc[0]), shared_turns(paths["path"].iloc[-1], after))
    keys, above = forest.keys(), forest.parent
    nodes = pd.DataFrame(forest.counts, columns=COUNTS)
    return nodes.assign(
        part=int(paths["part"].iloc[0]), node=keys, parent=[keys[a] if a >= 0 else None for a in above], depth=forest.depth, conv_id=forest.least,
        parent_conv_id=pd.array([forest.least[a] if a >= 0 else None for a in above], "Int64"),
        outside=[forest.reaches_outside(k) for k in range(len(keys))],
    )[[c.split()[0] for c in PART_NODES.split(", ")]]


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie over ``paths`` (see :func:`conversation_paths`), one row for each.

    A node stands for a sequence of first turns with which at least one
    conversation begins, the empty one included. Returns ``node`` and
    ``parent`` (keys; the root has no parent), ``depth`` (turns), ``conv_id``
    (the least id of the conversations that begin so), ``parent_conv_id``,
    ``n_convs`` (those conversations), ``n_children``, ``n_leaves`` (nodes
    without children at or below this one) and ``saved_tokens``: the words
    that needn't be read again at or below this node if each shared turn is
    read once. No conversations give no rows.

    Equal conversations are counted before anything else, so a common one is
    one row. One conversation is worked on in one task, at 16 bytes a turn.
    """
    unique = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words"))
    slices = stored(unique.repartitionByRange("path").withColumn("part", F.spark_partition_id()), "sorted-paths")
    order = Window.orderBy("part")  # one row for each slice
    edges = slices.groupBy("part").agg(F.min("path").alias("least"), F.max("path").alias("most"))
    edges = edges.select("part", F.lag("most").over(order).alias("before"), F.lead("least").over(order).alias("after"))
    nodes = slices.groupBy("part").cogroup(edges.groupBy("part")).applyInPandas(_slice_nodes, PART_NODES)
    nodes = stored(nodes, "slice-nodes")

    wide = nodes.where("outside")
    merged = wide.groupBy("node").agg(
        F.min("part").alias("part"), F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in COUNTS),
    )
    merged = saved(merged)
    # Children look up a wide parent in their own slice, so that the children of a common node stay spread.
    above = wide.select("part", "node").join(merged.select("node", F.col("conv_id").alias("above")), "node").withColumnRenamed("node", "parent")
    every = nodes.where("NOT outside").drop("outside").unionByName(merged, allowMissingColumns=True)
    every = every.join(above, ["part", "parent"], "left")
    return every.select("node", "parent", "depth", "conv_id", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), *COUNTS)

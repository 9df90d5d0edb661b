"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orderpay.llm.prefix_trie import conversation_paths, path_node, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, words string, path string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Depth, least member, parent's least member and the four counts of each node."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[: len(n)] == n and m != n for m in below) for n in below)
        tokens = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        rows.append((len(node), min(own), parent, len(own), len(children), leaves, tokens))
    return sorted(rows, key=str)


def found_trie(spark, rows, only_ids=()) -> list[tuple]:
    turns = spark.createDataFrame([(*r, "other", "other") for r in rows], TURNS).repartition(3)
    ids = spark.createDataFrame([(i,) for i in only_ids], "conv_id long")
    trie = prefix_trie(conversation_paths(turns, ids)).collect()
    assert len({bytes(r.node) for r in trie}) == len(trie)
    return sorted(((r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in trie), key=str)


def test_trie_equals_a_plain_one(spark):
    # Chat turns made up for the test: few different ones, so that conversations share many openings.
    draw = random.Random(4)
    conversations = {
        k: [(draw.choice("ua"), " word" * draw.choice([0, 1, 1, 2])) for _ in range(draw.choice([1, 2, 3, 5, 9]))] for k in range(-20, 280)
    }
    for k in range(1000, 1100):
        conversations[k] = [("u", "hello there")] * 3
    conversations[7] = [("u", "hello there")] * 300 + [("a", "x " * 50_000)]
    rows = [(k, t, *turn) for k, turns in conversations.items() for t, turn in enumerate(turns)]
    conversations[5000] = []
    assert found_trie(spark, rows, [5000, 7]) == plain_trie(conversations)


def test_nulls_ties_and_no_rows(spark):
    rows = [(1, None, None, None), (1, 5, "u", "b"), (2, 0, "", ""), (2, 1, "u", "b"), (2, 1, "u", "b"), (None, 1, "u", "x")]
    assert found_trie(spark, rows) == plain_trie({1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b"), ("u", "b")]})
    assert found_trie(spark, []) == []


def test_paths_lead_to_their_nodes(spark):
    rows = [(k, t, "u", f"{t * k % 3}", "", "") for k in range(20) for t in range(k % 4 + 1)]
    paths = conversation_paths(spark.createDataFrame(rows, TURNS))
    ends = paths.select(path_node(F.col("path")).alias("node"), F.size("words").alias("turns"))
    joined = ends.join(prefix_trie(paths), "node")
    assert joined.where("turns = depth").count() == 20

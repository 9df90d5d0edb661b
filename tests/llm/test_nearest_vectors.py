"""Nearest neighbours found, against the distances to all vectors."""

from __future__ import annotations

import numpy as np

from orderpay.llm.nearest_vectors import nearest

VECTORS = "vec_id long, embedding array<float>, score string, rank string"


def exact(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[float, int]]:
    measured = [(float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query]
    return sorted(measured)[:k]


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [float(x) for x in v], "s", "r") for i, v in rows], VECTORS).repartition(4)


def recall(spark, vectors: np.ndarray, every: int) -> float:
    vectors = vectors.astype(np.float32).astype(np.float64)
    named = dict(enumerate(vectors))
    frame = table(spark, named.items())
    rows = nearest(frame, frame.where(f"vec_id % {every} = 0")).collect()
    found: dict[int, dict[int, float]] = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = []
    for query in range(0, len(vectors), every):
        best = exact(named, query, 10)
        assert len(found[query]) == 10 and list(found[query].values()) == sorted(found[query].values())
        hits += [i in found[query] for _, i in best]
        assert all(abs(found[query][i] - d) < 1e-12 for d, i in best if i in found[query])
    return float(np.mean(hits))


def test_directions_without_any_order(spark):
    draw = np.random.default_rng(1).normal(size=(6000, 64))
    assert recall(spark, draw / np.linalg.norm(draw, axis=1)[:, None], 60) >= 0.9


def test_groups_of_different_lengths(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 24)) * draw.uniform(0.2, 3, (30, 1))
    assert recall(spark, centres[draw.integers(0, 30, 4000)] + 0.1 * draw.normal(size=(4000, 24)), 50) >= 0.9


def test_copies_odd_vectors_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(None, [1, 0]), (90, None), (91, []), (92, [0, 0]), (93, [nan, 1]), (94, [inf, 1]), (95, [1, 2, 3])]
    rows = [*((i, [3, 4]) for i in range(40)), (50, [3, 5]), (50, [3, 5]), (51, [3, 3]), *odd]
    frame = table(spark, rows)
    found = nearest(frame, frame.where("vec_id IN (5, 50, 90, 92, 93, 95)")).collect()
    by_query = {q: [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in (5, 50, 90, 92, 93, 95)}
    assert by_query[5] == [(k + 1, i, 0.0) for k, i in enumerate([0, 1, 2, 3, 4, 6, 7, 8, 9, 10])]
    assert by_query[50] == [(k + 1, k, 1.0) for k in range(10)]
    assert not any(by_query[q] for q in (90, 92, 93, 95))
    few = table(spark, rows[-8:])
    assert nearest(few, few).collect() == []
    assert nearest(frame.limit(0), frame.limit(0)).collect() == []

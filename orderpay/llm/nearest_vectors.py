"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation, made of sign flips and fast Hadamard transforms, turns
every vector, and the signed axis nearest to it becomes its hash. Two hashes
name a cell of a table, and there are several tables. A query looks into the
cells that are likeliest to hold its neighbours, in that order, until it has
seen enough vectors, and measures the exact distance to each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from orderpay.llm.tables import stored

TABLES = 8
AXES = 128  # of the rotated vector at most; with signs and two hashes, a table has 65,536 cells
SEEN = 40  # times the square root of the number of vectors: what a query looks at
ROWS_PER_BIN = 5_000
SPREAD = 40_503  # odd, deals neighbouring cells to different bins
IN_BIN = "bin long, asks boolean, id long, cells array<int>, vector array<double>"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL or zero, and all of its components finite."""
    size = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.abs(x.cast("double")))  # NULL if a component is
    return F.coalesce((size > 0) & (size < float("inf")), F.lit(False))  # NaN counts as greater than infinity


def _rotated(points: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; the number of columns is a power of two."""
    n, d = points.shape
    signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (3, d))
    for k in range(3):
        points = points * signs[k]
        half = 1
        while half < d:
            pairs = points.reshape(n, -1, 2, half)
            points = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, d)
            half *= 2
        points = points / np.float32(np.sqrt(d))
    return points


def on_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Unit vectors that lie close if the vectors do; one more component makes up for a length below ``radius``."""
    lengths = np.linalg.norm(vectors, axis=1)
    scaled = vectors / np.maximum(lengths, radius)[:, None]
    points = np.zeros((len(vectors), 1 << vectors.shape[1].bit_length()), np.float32)
    points[:, : vectors.shape[1]] = scaled
    points[:, vectors.shape[1]] = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    return points


def signed_axes(points: np.ndarray, table: int) -> list[np.ndarray]:
    """For both hashes of a table how far every point reaches along each signed axis."""
    turned = [_rotated(points, 2 * table + k)[:, :AXES] for k in range(2)]
    return [np.hstack([t, -t]) for t in turned]


def cells(points: np.ndarray) -> np.ndarray:
    """The cell of every point in each table, numbered over all tables."""
    found = np.empty((len(points), TABLES), np.int32)
    for table in range(TABLES):
        one, other = signed_axes(points, table)
        found[:, table] = (table * 2 * AXES + one.argmax(axis=1)) * 2 * AXES + other.argmax(axis=1)
    return found


def likely_cells(points: np.ndarray, sizes: np.ndarray, seen: float) -> list[np.ndarray]:
    """For every point the likeliest cells that are not empty, in each table as many as hold a share of ``seen`` vectors."""
    found: list[list[np.ndarray]] = [[] for _ in points]
    per_table = (2 * AXES) ** 2
    for table in range(TABLES):
        one, other = signed_axes(points, table)
        full = np.flatnonzero(sizes[table * per_table : (table + 1) * per_table])
        held = sizes[table * per_table + full]
        for k in range(len(points)):
            padded = [np.pad(s[k], (0, 2 * AXES - len(s[k]))) for s in (one, other)]
            order = np.argsort(-(padded[0][full // (2 * AXES)] + padded[1][full % (2 * AXES)]))
            enough = np.searchsorted(np.cumsum(held[order]), seen / TABLES) + 1
            found[k].append(table * per_table + full[order[:enough]])
    return [np.concatenate(f).astype(np.int32) for f in found]


def _same_length(vectors: pd.Series) -> Iterator[tuple[pd.Index, np.ndarray]]:
    for _, same in vectors.groupby(vectors.map(len)):
        yield same.index, np.array(same.tolist(), np.float64)


def _cell_finder(radius: float) -> Callable[[Column | str], Column]:
    """A column function from a vector to its cells in all tables."""

    def find(vectors: pd.Series) -> pd.Series:
        found = [pd.Series(list(cells(on_sphere(v, radius))), at) for at, v in _same_length(vectors)]
        return pd.concat(found).reindex(vectors.index) if found else pd.Series([], dtype=object)

    return F.pandas_udf(find, ArrayType(IntegerType()))


def _askers(radius: float, sizes: Broadcast, seen: float, bins: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For every query one row for each bin in which it looks, with the cells that it wants there."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for queries in batches:
            for at, vectors in _same_length(queries["embedding"]):
                found = []
                for row, vector, wanted in zip(at, vectors, likely_cells(on_sphere(vectors, radius), sizes.value, seen), strict=True):
                    shares = -(-sizes.value[wanted] // ROWS_PER_BIN)
                    wanted = np.repeat(wanted, shares)
                    share = np.arange(len(wanted)) - np.repeat(np.cumsum(shares) - shares, shares)
                    own = (wanted.astype(np.int64) * SPREAD + share) % bins
                    order = np.argsort(own, kind="stable")
                    starts = np.flatnonzero(np.diff(own[order], prepend=-1))
                    for number, part in zip(own[order][starts], np.split(wanted[order], starts[1:]), strict=True):
                        found.append((len(vector) * bins + number, True, queries["vec_id"][row], np.unique(part), vector))
                yield pd.DataFrame(found, columns=[c.split()[0] for c in IN_BIN.split(", ")])

    return ask


def _neighbours(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Search bins that arrive one after the other, each with its vectors first and its queries after them."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, ids, places, vectors = None, [], None, None, None
        for batch in batches:
            found = []
            for (at, asks), rows in batch.groupby(["bin", "asks"], sort=True):
                if at != current:
                    current, parts, ids = at, [], None
                if not asks:
                    parts.append(rows)
                    continue
                if ids is None:
                    if not parts:
                        continue
                    held = pd.concat(parts)
                    places = held["cells"].map(lambda c: c[0]).to_numpy()
                    order = np.argsort(places, kind="stable")
                    places, ids = places[order], held["id"].to_numpy()[order]
                    vectors, parts = np.array(held["vector"].tolist(), np.float64)[order], []
                for query, wanted, vector in zip(rows["id"], rows["cells"], rows["vector"], strict=True):
                    starts, ends = np.searchsorted(places, wanted), np.searchsorted(places, wanted, side="right")
                    near = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends, strict=True)])
                    near = near[ids[near] != query]
                    distances = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
                    ranked = np.lexsort((ids[near], distances))
                    once = np.unique(ids[near][ranked], return_index=True)[1]  # several tables may lead to one vector
                    best = ranked[np.sort(once)[:k]]
                    found += [(query, i, d) for i, d in zip(ids[near[best]].tolist(), distances[best].tolist(), strict=True)]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, seen: int = SEEN) -> DataFrame:
    """The ``k`` nearest vectors that were found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables hold ``vec_id`` and ``embedding``. ``score`` is the Euclidean
    distance in double precision, ``rank`` counts from 1, and ties go to the
    smaller id. A vector with the query's own id is no neighbour. Vectors are
    compared with those of equal length. Vectors without direction (see
    :func:`usable`) and rows without an id take no part, and a repeated id
    counts once, at its smallest distance.

    A query sees about ``seen`` times the square root of the number of
    vectors. More finds more true neighbours and takes longer.
    """
    # Of equal vectors only the least ids can be among the nearest, the query's own besides.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    index = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
    index = index.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    asked = queries.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows, radius = index.agg(F.count(F.lit(1)), F.percentile_approx(length, 0.99)).first()
    placed = stored(index.select("vec_id", "embedding", _cell_finder(radius)("embedding").alias("cells")), "vector-cells")

    # At most one count for each cell, however many vectors there are.
    counts = placed.select(F.explode("cells").alias("cell")).groupBy("cell").count()
    known = counts.toArrow()
    sizes = np.zeros(TABLES * (2 * AXES) ** 2, np.int64)
    sizes[known["cell"].to_numpy()] = known["count"].to_numpy()
    bins = rows * TABLES // ROWS_PER_BIN + 1

    held = placed.select("vec_id", "embedding", F.explode("cells").alias("cell")).join(F.broadcast(counts), "cell")
    share = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("count") / ROWS_PER_BIN))
    number = F.size("embedding") * F.lit(bins) + (F.col("cell").cast("long") * SPREAD + share) % bins
    held = held.select(number.alias("bin"), F.lit(False).alias("asks"), F.col("vec_id").alias("id"), F.array("cell").alias("cells"), F.col("embedding").alias("vector"))
    shared = vectors.sparkSession.sparkContext.broadcast(sizes)
    asks = asked.mapInPandas(_askers(radius, shared, seen * rows**0.5, bins), IN_BIN)
    both = held.select(*(F.col(c.split()[0]).cast(c.split(maxsplit=1)[1]) for c in IN_BIN.split(", "))).unionByName(asks)
    found = both.repartition("bin").sortWithinPartitions("bin", "asks").mapInPandas(_neighbours(k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

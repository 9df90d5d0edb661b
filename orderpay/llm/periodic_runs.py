"""Passages that repeat with a fixed period of words, such as a sentence written a hundred times in a row.

A document is cut into overlapping tiles once for every octave of periods,
with tiles as fine as the periods they are to show. Each tile is solved on its
own: at the edges of its blocks, Z-functions in both directions tell how far
the text stays equal to itself at a distance. Tiles are spread over all tasks,
whichever document they come from, and the fragments found are stitched
together by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderpay.llm.near_groups import NO_ID, text_keys
from orderpay.llm.tables import stored

LEAST_WORDS = 24
LEAST_PERIODS = 3
FIRST_STEP = 8  # periods up to twice as long belong to the first octave
TILE_WORDS = 4096
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
WORDS_AT_ONCE = 1_000_000
SAME = ["doc_id", "text_hash"]
TILES = "doc_id long, text_hash long, text string, step int, first long, words binary, blocks binary"
TILE_COLUMNS = [column.split()[0] for column in TILES.split(", ")]


def spaced_words(text: str) -> list[bytes]:
    """The words of a text: what stands between spaces, tabs and line breaks of ASCII."""
    return text.encode().split()


def _doubled(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Hashes of stretches of ``2 * reach`` words from those of ``reach`` words."""
    mixed = (hashes[:-reach] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[reach:]
    mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def returning_blocks(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For every octave its step, and where the blocks of that many words begin that return within one period.

    ``numbers`` holds a number for each word, equal for equal words. A run
    is so long that at least one block lies in all but its last period.
    """
    hashes = numbers.astype(np.uint64) + np.uint64(1)
    for reach in (1, 2, 4):
        hashes = _doubled(hashes, reach) if len(hashes) > reach else hashes[:0]
    step = FIRST_STEP
    while len(numbers) >= max(LEAST_WORDS, LEAST_PERIODS * step):
        rows = -(-len(hashes) // step)
        grid = np.zeros(rows * step, np.uint64)
        grid[: len(hashes)] = hashes
        real = (np.arange(rows * step) < len(hashes)).reshape(rows, step)
        grid = grid.reshape(rows, step)
        again = np.zeros(rows, bool)
        again[:-1] = ((grid[1:] == grid[:-1, :1]) & real[1:]).any(axis=1)
        if step == FIRST_STEP:
            again |= ((grid[:, 1:] == grid[:, :1]) & real[:, 1:]).any(axis=1)
        if again.any():
            yield step, np.flatnonzero(again) * step
        if len(hashes) <= step:
            return
        hashes = _doubled(hashes, step)
        step *= 2


def tiles(numbers: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Tiles that may hold a run: step, first word, the tile's words, and the blocks to look at, counted from there."""
    for step, blocks in returning_blocks(numbers):
        width = max(step, TILE_WORDS)
        for tile in np.unique(blocks // width):
            first = max(int(tile) * width - step, 0)
            own = blocks[blocks // width == tile]
            yield step, first, numbers[first : int(own[-1]) + 4 * step], own - first


def z_function(values: list[int]) -> list[int]:
    """For every place, how many values from there on equal those at the beginning."""
    n, left, right = len(values), 0, 0
    z = [n] + [0] * (n - 1)
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and values[k] == values[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


def fragments(step: int, words: list[int], blocks: list[int]) -> list[tuple[int, int, int]]:
    """Period, start and end of stretches in which each word returns one period later, as far as a tile shows them.

    A period that is a multiple of a shorter one is left out.
    """
    found: list[tuple[int, int, int]] = []
    last: dict[int, int] = {}
    for block in blocks:
        ahead = z_function(words[block : block + 4 * step])
        periods = range(1 if step == FIRST_STEP else step, min(2 * step, len(ahead)))
        periods = [q for q in periods if ahead[q] >= step]
        if not periods:
            continue
        begin, end = max(block - step, 0), min(block + 2 * step, len(words))
        behind = z_function([*reversed(words[begin:block]), -1, *reversed(words[begin:end])])
        for period in periods:
            shortest = next(p for p in range(1, period + 1) if p + ahead[p] >= period)
            if shortest < period and period % shortest == 0:
                continue
            at = block - behind[block - begin + 1 + end - block - period]
            if period in last and at <= found[last[period]][2]:
                found[last[period]] = (period, found[last[period]][1], block + ahead[period])
            else:
                last[period] = len(found)
                found.append((period, at, block + ahead[period]))
    return found


def _numbered_words(text: str) -> np.ndarray:
    words = spaced_words(text)
    return pd.factorize(np.array(words, object))[0].astype(np.int32) if len(words) >= LEAST_WORDS else np.empty(0, np.int32)


def _suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every document that has tiles one row with its text and one for each tile."""
    rows: list[tuple] = []
    size = 0
    for docs in batches:
        for doc_id, text_hash, text in docs.itertuples(index=False):
            suspected = False
            for step, first, words, blocks in tiles(_numbered_words(text)):
                rows.append((doc_id, text_hash, None, step, first, words.tobytes(), blocks.astype(np.int32).tobytes()))
                suspected = True
                size += len(words)
                if size > WORDS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=TILE_COLUMNS)
                    rows, size = [], 0
            if suspected:
                rows.append((doc_id, text_hash, text, None, None, None, None))
                size += len(text)
    if rows:
        yield pd.DataFrame(rows, columns=TILE_COLUMNS)


def _solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [
            (t.doc_id, t.text_hash, period, t.first + start, t.first + end)
            for t in rows.itertuples(index=False)
            for period, start, end in fragments(t.step, np.frombuffer(t.words, np.int32).tolist(), np.frombuffer(t.blocks, np.int32).tolist())
        ]
        yield pd.DataFrame(found, columns=[*SAME, "period", "start", "end"])


def _stitched(parts: DataFrame) -> DataFrame:
    """Runs from fragments: those of one period that touch are one stretch."""
    by_start = Window.partitionBy(*SAME, "period").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    parts = parts.withColumn("stretch", F.sum("new").over(by_start))
    runs = parts.groupBy(*SAME, "period", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = runs.select(*SAME, "start", (F.col("end") - F.col("start") + F.col("period")).alias("length"), "period")
    return runs.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))


@F.pandas_udf(StringType())
def _without_runs(text: pd.Series, runs: pd.Series) -> pd.Series:
    """The words of each text joined by one space, without those that a run repeats."""
    result = []
    for one, found in zip(text, runs, strict=True):
        words = spaced_words(one)
        change = np.zeros(len(words) + 1, np.int64)
        for run in found:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        result.append(b" ".join([words[i] for i in kept]).decode())
    return pd.Series(result, dtype=object)


def _others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The documents that have no tile, with their words joined by one space."""
    for docs in batches:
        docs = docs[[next(tiles(_numbered_words(t)), None) is None for t in docs["text"]]]
        if len(docs):
            yield docs.assign(text=[b" ".join(spaced_words(t)).decode() for t in docs["text"]])


def without_periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs, and its text with only the first period of each.

    A run is a stretch of consecutive words of one smallest period that can't
    be made longer, of at least 24 words and three periods. Returns one row
    for each row of ``docs``: ``doc_id``, ``runs`` (start and length in words,
    and period, sorted) and ``text``, all words that are left joined by one
    space. Words stand between ASCII white space and are compared exactly. A
    NULL text counts as empty and has no runs; repeated rows and ids, NULL ids
    included, are told apart by their text. Other columns are not read.

    Only texts in which a block of words returns are kept for the second step
    and moved between tasks. The tiles of a long one are solved in many tasks.
    """
    keyed = text_keys(docs)
    suspects = stored(keyed.mapInPandas(_suspects, TILES), "suspects")
    pieces = suspects.where("step IS NOT NULL").drop("text").repartition(*SAME, "step", "first")
    parts = pieces.mapInPandas(_solved, "doc_id long, text_hash long, period long, start long, end long")
    runs = _stitched(parts).groupBy(*SAME).agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).cast(RUNS).alias("runs"))
    found = suspects.where("step IS NULL").select(*SAME, "text").join(runs, SAME, "left")
    none = F.array().cast(RUNS)
    found = found.withColumn("runs", F.coalesce("runs", none)).select("doc_id", "runs", _without_runs("text", "runs").alias("text"))
    others = keyed.select("doc_id", "text").mapInPandas(_others, "doc_id long, text string").withColumn("runs", none)
    own_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return others.unionByName(found).select(own_id, "runs", "text")

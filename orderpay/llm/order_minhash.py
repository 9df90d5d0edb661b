"""Near copies found by order-preserving minimum hashes.

A sketch of a text takes the few shingles of five words that hash least and
keeps them in the order of the text. Two texts share a sketch if they share
those shingles and have them in the same order, which a moved or rewritten
passage breaks, so shared sketches follow edit similarity more closely than
plain minimum hashes do. Repeated shingles are told apart by a label that
counts them. Every text has several sketches under different hashes, and
texts that share any of them are aligned before they count as near copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from orderpay.llm.alignment import labelled_shingles
from orderpay.llm.near_groups import NO_ID, near_groups, text_keys, word_counts
from orderpay.llm.tables import packed

SKETCHES = 24
KEPT = 2
FACTORS = np.random.default_rng(5).integers(0, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHINGLES_AT_ONCE = 50_000


def sketches(text: str) -> np.ndarray:
    """The sketches of a text, each as one number; none if it has no words.

    Every sketch keeps ``KEPT`` shingles, or all if the text has fewer.
    """
    shingles = labelled_shingles(text)
    if not len(shingles):
        return np.empty(0, np.int64)
    kept = min(KEPT, len(shingles))
    result = np.empty(SKETCHES, np.uint64)
    at_once = max(1, SHINGLES_AT_ONCE // len(shingles))
    for k in range(0, SKETCHES, at_once):
        factors = FACTORS[k : k + at_once]
        ranks = shingles * factors[:, None]
        ranks ^= ranks >> np.uint64(32)
        ranks *= np.uint64(0xD6E8FEB86659FD93)
        least = np.argpartition(ranks, kept - 1, axis=1)[:, :kept] if kept < len(shingles) else np.tile(np.arange(kept), (len(ranks), 1))
        least.sort(axis=1)  # back into text order
        joined = factors.copy()
        for place in least.T:
            joined = (joined ^ shingles[place]) * np.uint64(0x9E3779B97F4A7C15)
            joined ^= joined >> np.uint64(31)
        result[k : k + at_once] = joined
    return result.view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def text_sketches(text: pd.Series) -> pd.Series:
    """All sketches of each text."""
    return pd.Series([sketches(t) for t in text])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Put every document into a class of exact and near copies: ``doc_id``, ``text_hash``, ``class_id``.

    Near copies align in at least 0.8 of their shingles of five words. NULL
    texts count as empty, and all empty texts are copies of each other.
    """
    return near_groups(docs, text_keys(docs).withColumn("keys", text_sketches("text")).withColumn("size", word_counts("text")).drop("text"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` for every document; exact and near copies share a ``class_id``, other documents don't.

    It is the least id among the copies, or a hash if none has an id or unrelated documents repeat that id.
    """
    return near_duplicates(docs).select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "class_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without copies: of every class the one with the least id stays, with all its columns.

    Of rows that repeat both id and text, one stays.
    """
    keepers = near_duplicates(docs).groupBy("class_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select("kept.*")
    same = Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(0))
    keyed = packed(docs, doc_id=F.coalesce("doc_id", F.lit(NO_ID)), text_hash=F.xxhash64(F.coalesce("text", F.lit(""))))
    kept = keyed.join(keepers, ["doc_id", "text_hash"]).withColumn("copy", F.row_number().over(same)).where("copy = 1")
    return kept.select("row.*")

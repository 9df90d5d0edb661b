"""From documents that share a hashed key to groups of near copies, without listing all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructType

from orderpay.llm.alignment import LEAST_SIMILARITY, aligned_similarity, word_hashes
from orderpay.llm.tables import linked_groups, saved, stored

NO_ID = -(2**63)
WORD_BUCKETS = 64
TILE = 1000
TILE_WORDS = 2_000_000


def text_keys(docs: DataFrame) -> DataFrame:
    """``doc_id`` (NULL becomes the least id), the hash of the text (NULL counts as empty) and the text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


@F.pandas_udf(BooleanType())
def alike(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two texts align well enough. Neighbouring rows often repeat a text, which is then read once."""
    result, seen, words = [], None, None
    for one, other in zip(a, b, strict=True):
        if other != seen:
            seen, words = other, word_hashes(other)
        result.append(aligned_similarity(word_hashes(one), words) > 0)
    return pd.Series(result, dtype=bool)


@F.pandas_udf(StructType().add("words", IntegerType()).add("counts", BinaryType()))
def word_counts(text: pd.Series) -> pd.DataFrame:
    """How many words each text has, in all and in each of ``WORD_BUCKETS`` buckets of words (255 at most)."""
    hashes = [word_hashes(t) for t in text]
    counts = [np.bincount((h % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS) for h in hashes]
    return pd.DataFrame({"words": [len(h) for h in hashes], "counts": [np.minimum(c, 255).astype(np.uint8).tobytes() for c in counts]})


def words_to_spare(words: int, counts: np.ndarray, other_words: np.ndarray, other_counts: np.ndarray) -> np.ndarray:
    """For a text and each of several others, twice the words that can be aligned beyond those needed, as far as word counts tell.

    Words that one text has more often than the other stay without a partner,
    so below 0 the two texts can't align well enough.
    """
    total = words + other_words
    unpaired = np.abs(counts - other_counts).sum(axis=1, dtype=np.int64)
    return total - unpaired - 2 * np.ceil(LEAST_SIMILARITY / (1 + LEAST_SIMILARITY) * total)


def links_between(
    key: int, tiles: np.ndarray, hashes: np.ndarray, classes: np.ndarray, keys: np.ndarray, words: np.ndarray, counts: np.ndarray, texts: np.ndarray
) -> list[dict]:
    """Pairs of texts that align well enough, as few as put together all classes that such pairs connect.

    Texts are compared with those of the other tile or, if there is only one,
    with each other. Texts of the largest class wait for the others to ask
    them, and two texts with several common keys meet at the least of them only.
    """
    counts = np.frombuffer(b"".join(counts), np.uint8).reshape(-1, WORD_BUCKETS).astype(np.int16)
    _, group, sizes = np.unique(classes, return_inverse=True, return_counts=True)
    waiting = group == sizes.argmax()
    other_tile = (tiles != tiles[0]).any()
    hashed, links = {}, []

    def words_of(k):
        if k not in hashed:
            hashed[k] = word_hashes(texts[k])
        return hashed[k]

    for k in np.flatnonzero(~waiting):
        asked = waiting.copy()
        asked[k + 1 :] = True
        asked &= group != group[k]
        if other_tile:
            asked &= tiles != tiles[k]
        asked = np.flatnonzero(asked)
        spare = words_to_spare(words[k], counts[k], words[asked], counts[asked])
        own_keys = set(keys[k])
        for other in asked[np.argsort(-spare, kind="stable")][: np.count_nonzero(spare >= 0)]:
            if group[other] == group[k] or min(own_keys.intersection(keys[other])) != key:
                continue
            if aligned_similarity(words_of(k), words_of(other)) > 0:
                links.append({"a": hashes[k], "b": hashes[other]})
                group[group == group[other]] = group[k]
    return links


@F.pandas_udf(ArrayType(StructType().add("a", LongType()).add("b", LongType())))
def found_links(
    key: pd.Series, tiles: pd.Series, hashes: pd.Series, classes: pd.Series, keys: pd.Series, words: pd.Series, counts: pd.Series, texts: pd.Series
) -> pd.Series:
    """:func:`links_between` the texts of each row."""
    return pd.Series([links_between(*row) for row in zip(key, tiles, hashes, classes, keys, words, counts, texts, strict=True)], dtype=object)


def links_apart(members: DataFrame, first: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that put together all texts which share a key and align well enough, but are in different classes.

    ``members`` holds ``key``, ``text_hash``, ``class``, all ``keys`` of the text and its
    :func:`word_counts`. The texts of a key are dealt into tiles, and each two
    tiles meet in a row of their own, so a key of any size is spread over
    tasks. Pairs are compared where they meet and never listed.
    """
    tiles = F.ceil(F.greatest(F.count(F.lit(1)) / TILE, F.sum("words") / TILE_WORDS)).cast("int")
    sizes = members.groupBy("key").agg(tiles.alias("tiles"), F.min("class").alias("least"), F.max("class").alias("most"))
    split = stored(members.join(sizes.where("least != most").select("key", "tiles"), "key"), "texts-apart")
    texts = split.select("text_hash").distinct().join(first, "text_hash").join(text_keys(docs), ["doc_id", "text_hash"])
    split = split.join(texts.select("text_hash", "text").dropDuplicates(["text_hash"]), "text_hash")
    split = split.withColumn("tile", F.pmod(F.xxhash64("text_hash"), "tiles").cast("int"))
    meeting = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    fields = ["tile", "text_hash", "class", "keys", "words", "counts", "text"]
    pairs = split.select("key", meeting.alias("other"), *fields).groupBy("key", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
    met = pairs.agg(F.collect_list(F.struct(*fields)).alias("met"))
    return met.select(F.inline(found_links("key", *(F.col("met").getField(f) for f in fields))))


def confirmed(pairs: DataFrame, first: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs of text hashes ``(a, b)`` whose texts align well enough. ``first`` names a document for each hash."""
    texts = text_keys(docs)
    pairs = pairs.withColumnRenamed("a", "text_hash").join(first, "text_hash").join(texts, ["doc_id", "text_hash"])
    pairs = pairs.select(F.col("text_hash").alias("a"), F.col("text").alias("a_text"), F.col("b").alias("text_hash"))
    pairs = pairs.join(first, "text_hash").join(texts, ["doc_id", "text_hash"])
    return pairs.where(alike("a_text", "text")).select("a", F.col("text_hash").alias("b"))


def near_groups(docs: DataFrame, keyed: DataFrame) -> DataFrame:
    """Put every document into a class of exact and near copies.

    ``keyed`` holds ``doc_id`` and ``text_hash`` as :func:`text_keys` gives
    them, the text's :func:`word_counts` as ``size``, and ``keys``: near
    copies are expected to share one of these numbers. First, all texts with a
    key are compared with one of them, which puts most copies together without
    listing their pairs. That centre is the text that meets most others over
    all its keys: an original shares more keys with each of its copies than
    they share with each other. Then all texts that share a key but are still
    in different classes are compared too, unless their word counts already
    rule it out; the likeliest come first, and those that a link has put
    together meanwhile are skipped. So any two texts that share a key and align
    well enough end up in one class.

    Returns ``doc_id``, ``text_hash`` and ``class_id``, one row for each row
    of ``keyed``. Only members of one class share its ``class_id``: the least
    id of the class or, if no member has an id or other classes have the same
    least id, the least text hash of the class. Texts without words are only
    put together with equal ones.
    """
    keyed = saved(keyed)
    own_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    least_ids = keyed.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"), F.min(own_id).alias("least_id"))
    first = least_ids.drop("least_id")
    members = keyed.select("text_hash", F.explode("keys").alias("key")).distinct()
    shared = members.join(members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key")
    meets = shared.groupBy("text_hash").agg(F.sum("n").alias("meets"))
    shared = saved(shared.join(meets, "text_hash").select("key", "text_hash", "meets"))
    centres = shared.groupBy("key").agg(F.max(F.struct("meets", "text_hash")).alias("most"))
    pairs = shared.join(centres, "key").select("text_hash", F.col("most.text_hash").alias("centre"))
    pairs = pairs.where("text_hash != centre").distinct()

    groups = linked_groups(confirmed(pairs.toDF("a", "b"), first, docs))

    of_text = keyed.groupBy("text_hash").agg(F.first("size").alias("size"), F.first("keys").alias("keys")).select("text_hash", "keys", "size.*")
    apart = shared.select("key", "text_hash").join(groups, F.col("text_hash") == F.col("node"), "left")
    apart = apart.select("key", "text_hash", F.coalesce("least", "text_hash").alias("class")).join(of_text, "text_hash")
    links = saved(links_apart(apart, first, docs))
    if not links.isEmpty():
        groups = linked_groups(links.union(groups.select("node", "least")))

    classed = least_ids.join(groups, F.col("text_hash") == F.col("node"), "left")
    classed = classed.select("text_hash", "least_id", F.coalesce("least", "text_hash").alias("class"))
    ids = classed.groupBy("class").agg(F.min("least_id").alias("least_id"))
    unique = ids.where("least_id IS NOT NULL").groupBy("least_id").agg(F.min("class").alias("class"), F.count(F.lit(1)).alias("n")).where("n = 1")
    classed = classed.drop("least_id").join(unique.select("class", "least_id"), "class", "left")
    classed = classed.select("text_hash", F.coalesce("least_id", "class").alias("class_id"))
    return keyed.select("doc_id", "text_hash").join(classed, "text_hash").select("doc_id", "text_hash", "class_id")

"""Fingerprints of whole texts that stay close when a text is edited.

A walk reads a text from its start and writes one character at every step.
Whether it then moves on or writes the same character again is decided by a
coin that depends only on the step and the character, and that all texts
share. Two texts write the same output until they differ; after an edit their
walks drift until they happen to fall into step again. So the edit distance
of two texts becomes the Hamming distance of what their walks write.

A fingerprint samples that output. For each of its slots, a fixed random
sequence of steps (each the latest of the slot's steps so far) decides which
step counts, so that texts of nearly the same length sample the same steps
and every step of a walk is equally likely. The share of equal slots of two
fingerprints estimates the share of equal output.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from orderpay.llm.near_groups import near_groups, text_keys, word_counts

SLOTS = 128
BAND = 4  # near_duplicates reads a band as one 32-bit number
LONGEST_WALK = 1 << 40
CHARS_AT_ONCE = 2_000_000
END = 63


def sampled_steps(slots: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """Steps at which a slot takes a new sample, ascending, and the slots that take it."""
    random = np.random.default_rng(17)
    steps, owners = [], []
    for slot in range(slots):
        step = 1
        while step < LONGEST_WALK:
            steps.append(step - 1)
            owners.append(slot)
            step = int(step / random.random()) + 1
    order = np.argsort(steps, kind="stable")
    return np.array(steps)[order], np.array(owners)[order]


STEPS, OWNERS = sampled_steps()


def coins(block: int, size: int) -> np.ndarray:
    """For each step of a block, 63 coin tosses as the bits of a number."""
    return np.random.default_rng([23, block]).integers(0, 2**63, size, dtype=np.int64)


def walk(texts: list[str]) -> np.ndarray:
    """Sampled output of the walks over ``texts``: one row of ``SLOTS`` bytes each, zeros for an empty text.

    All walks take each step together; those at the end of their text leave.
    """
    samples = np.zeros((len(texts), SLOTS), np.uint8)
    chars = [np.frombuffer((t + "\0").encode("utf-32-le", "replace"), np.uint32) for t in texts]
    ends = np.cumsum([len(c) for c in chars]) - 1
    mixed = np.concatenate(chars) * np.uint32(0x9E3779B1)
    signs = np.maximum(mixed >> np.uint32(24), 1).astype(np.uint8)
    coin = ((mixed >> np.uint32(10)) % np.uint32(END)).astype(np.int64)
    coin[ends] = END  # a coin that always says stay
    at = np.concatenate([[0], ends[:-1] + 1])
    rows = np.arange(len(texts))
    step, sample, block = 0, 0, 4096
    while len(rows):
        tosses = coins(step // block, block)
        for toss in tosses:
            own = coin[at]
            if STEPS[sample] == step:
                going = own != END
                while STEPS[sample] == step:
                    samples[rows[going], OWNERS[sample]] = signs[at[going]]
                    sample += 1
            np.right_shift(toss, own, out=own)
            own &= 1
            at += own
            step += 1
        going = coin[at] != END
        rows, at = rows[going], at[going]
    return samples


def fingerprints(texts: list[str]) -> list[str]:
    """Hexadecimal fingerprints, taken over so many texts at a time that they fit in memory."""
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    result: list[str] = [""] * len(texts)
    part, size = [], 0
    for i in [*order, None]:
        if part and (i is None or size + len(texts[i]) > CHARS_AT_ONCE):
            for k, row in zip(part, walk([texts[k] for k in part]), strict=True):
                result[k] = row.tobytes().hex()
            part, size = [], 0
        if i is not None:
            part.append(i)
            size += len(texts[i]) + 1
    return result


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of each text; NULL counts as empty."""
    return pd.Series(fingerprints(text.fillna("").tolist()))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal slots of two fingerprints, 0 to 1."""
    slots = [np.frombuffer(bytes.fromhex("".join(s)), np.uint8).reshape(-1, SLOTS) for s in (a, b)]
    return pd.Series((slots[0] == slots[1]).mean(axis=1))


def _bucket(doc_id: Column, edges: list[int]) -> Column:
    """How many of the ascending ``edges`` lie below the id; NULL lies in bucket 0 with the smallest."""
    below = F.size(F.filter(F.lit(edges) if edges else F.array().cast("array<bigint>"), lambda e: e < doc_id))
    return F.when(doc_id.isNull(), 0).otherwise(below)


def with_next(docs: DataFrame, rows_per_bucket: int = 1000, most_buckets: int = 1000) -> DataFrame:
    """Add ``next_text`` and ``next_fingerprint``: those of the next document by descending id.

    After the last comes the first again. NULL ids come last; documents that
    share an id follow each other by the hash of their text. Documents are
    dealt into ranges of ids, and the first document of each range is also
    put at the end of the range before, so no task sees them all.
    """
    rows = docs.count()
    parts = min(most_buckets, rows // rows_per_bucket + 1)
    shares = [k / parts for k in range(1, parts)]
    edges = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or [])) if shares else []
    ranged = docs.withColumn("_range", _bucket(F.col("doc_id"), edges)).withColumn("_hash", F.xxhash64("text"))
    heads = {r["_range"]: r["head"] for r in ranged.groupBy("_range").agg(F.max("doc_id").alias("head")).collect()}
    order = sorted(heads, reverse=True)
    follows = [(heads[b], order[k - 1]) for k, b in enumerate(order)]
    follow = F.broadcast(docs.sparkSession.createDataFrame(follows, "_head bigint, _before int"))
    copied = ranged.join(follow, F.col("doc_id").eqNullSafe(F.col("_head"))).withColumn("_range", F.col("_before"))
    both = ranged.withColumn("_copy", F.lit(0)).unionByName(copied.drop("_head", "_before").withColumn("_copy", F.lit(1)))
    both = both.withColumn("fingerprint", fingerprint("text"))
    order_by = Window.partitionBy("_range").orderBy("_copy", F.desc_nulls_last("doc_id"), "_hash")
    return (
        both.withColumn("next_text", F.lead("text").over(order_by))
        .withColumn("next_fingerprint", F.lead("fingerprint").over(order_by))
        .where("_copy = 0")
        .drop("_range", "_hash", "_copy")
    )


def edit_round_trip(docs: DataFrame) -> DataFrame:
    """Compare every document with an edit of itself and with the next document.

    The edit replaces the last half of the characters (rounded down) by the
    first as many of the next document, or all it has. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, one row for each row of ``docs``. A
    NULL text counts as empty. An empty text is like other empty texts only.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - half), F.col("next_text").substr(F.lit(1), half))
    pairs = with_next(texts).select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited")
    )
    pairs = pairs.withColumn("edited_fingerprint", fingerprint("edited"))
    return pairs.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose fingerprints agree in a band of slots and whose texts then prove alike.

    Finds copies with few edits: after an edit, the walks of two texts may
    stay out of step for long, so some copies with several edits are missed.

    Returns what :func:`orderpay.llm.near_groups.near_groups` returns.
    """
    @F.pandas_udf("array<bigint>")
    def bands(fingerprints: pd.Series) -> pd.Series:
        slots = np.frombuffer(bytes.fromhex("".join(fingerprints)), "<i4").astype(np.int64).reshape(-1, SLOTS // BAND)
        places = np.arange(SLOTS // BAND, dtype=np.int64) * np.int64(0x1E3779B97F4A7C15)
        return pd.Series(list(slots ^ places))

    return near_groups(docs, text_keys(docs).withColumn("keys", bands(fingerprint("text"))).withColumn("size", word_counts("text")).drop("text"))

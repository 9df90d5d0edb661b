"""Named corpus queries over a folder of tables.

Each takes a session and the folder that holds ``documents.parquet``
(``doc_id, text, lang, source, n_chars``), ``pages.parquet`` (``page_id, url,
html``), ``labels.parquet`` (``doc_id, quality, toxic``),
``benchmark.parquet`` (``item_id, text``) and ``embeddings.parquet``
(``vec_id, embedding, label``), and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.llm import (
    decontaminate,
    edit_fingerprint,
    language,
    mixing,
    nearest_vectors,
    order_minhash,
    pseudonyms,
    quality,
    repeats,
    sharding,
    url_filter,
)
from orderpay.sources.tables import read_table

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
PSEUDONYM_KEY = "example key; pass your own"
GOOD = 0.3


def _remainder(parts: int) -> Column:
    """A fixed number below ``parts`` for every document, to hold some out of learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page with host, path, the URL rule that fits best, and whether to allow or block it."""
    return url_filter.judge_urls(read_table(spark, tables, "pages"), URL_RULES)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's edit fingerprint beside those of an edited copy and of the next document."""
    return edit_fingerprint.edit_round_trip(read_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", F.coalesce(_remainder(4) == 2, F.lit(False)))
    model = language.fit(docs.where("doc_id IS NOT NULL AND NOT held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the least id among its exact and near copies."""
    return order_minhash.duplicate_classes(read_table(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards whose counts differ by one at most, equal texts together."""
    shards = sharding.shard_documents(read_table(spark, tables, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", F.coalesce(_remainder(5) == 0, F.lit(False)))
    labels = read_table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.fit(docs.where("NOT held_out"), labels)
    scored = quality.score(docs.select("doc_id", "held_out", "text"), weights).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def documents_with_pseudonyms(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms of the same format."""
    return pseudonyms.without_personal_data(read_table(spark, tables, "documents"), PSEUDONYM_KEY)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with other numbers or names too, and how much of each."""
    found = decontaminate.leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.drop("text_hash")


def training_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in a training order that keeps every source at its target weight."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", F.xxhash64("text").alias("text"))
    return mixing.mix(docs).select("row.doc_id", "row.source", "epoch", "block", "place")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that occur earlier."""
    return repeats.remove_repeats(read_table(spark, tables, "documents"))


def nearest_vectors_of_each_hundredth(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every vector whose id is divisible by 100, among all vectors."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 100 = 0"))

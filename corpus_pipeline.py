"""From raw documents to training shards: each stage takes all that the one before kept.

Run the whole pipeline with ``run(spark, folder_of_tables)``. The result holds
the documents with all their columns, and a ``shard`` and ``slot`` for each:
read a shard by rising slots to train in the order of the mixture.

Every stage keeps documents with NULLs in any column but ``text``: documents
without text, or without letters, fit no language and go first. Repeated rows
are copies, of which the second stage keeps one, the one with the least id and
then the least text hash. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderpay.llm import decontaminate, language, mixing, order_minhash, sharding
from orderpay.llm.tables import file_places
from orderpay.sources.tables import read_table
from orderpay.storage import work_path

LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters and those that fit no known language clearly."""
    return language.in_known_languages(docs, language.fit(docs), LEAST_LANGUAGE_SCORE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the least id of every group of exact and near copies."""
    return order_minhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with other numbers or names too."""
    return decontaminate.without_leaks(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put documents into training order, starting small sources again where they'd fall behind their weight."""
    return mixing.in_training_order(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give every document of the mixture its shard, and its slot there in the order of the mixture's files."""
    return sharding.sharded_in_order(file_places(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``. Each result is written once and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-{place}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

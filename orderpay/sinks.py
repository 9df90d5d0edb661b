"""Writing tables: plain overwrite, and publishing so readers never see a half-written report.

``write_table`` replaces a folder with Parquet. Spark's overwrite deletes the
old files before the new ones are committed, so a reader (or a failure) in
between sees a missing or partial folder.

``publish_table`` avoids that: each publication is written completely into a
new version folder, and only then is a marker for it added to the
``_published`` folder (written under a temporary name and renamed to a new
name, which is atomic). Readers take the newest marker (``read_published``),
so they see either the previous complete version or the new one. Nothing is
deleted; old versions stay for readers still using them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_published"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the folder ``path`` with ``df`` as Parquet (unbucketed, optionally partitioned).

    An empty DataFrame still writes a readable, schema-only table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _add_marker(spark: SparkSession, base: str, version: str) -> None:
    fs, jvm = _hadoop(spark, base)
    folder = f"{base}/{MARKERS}"
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{version}.tmp")
    final = jvm.org.apache.hadoop.fs.Path(f"{folder}/{version}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish {final}")


def current_version(spark: SparkSession, base: str) -> str | None:
    """The newest published version folder name under ``base``, or None before the first publication."""
    fs, jvm = _hadoop(spark, base)
    folder = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{MARKERS}")
    if not fs.exists(folder):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(folder)]
    names = [n for n in names if not n.startswith(".")]
    return max(names) if names else None


def publish_table(df: DataFrame, base: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new complete version under ``base`` and make it current; returns its path."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"v-{stamp}-{uuid.uuid4().hex[:8]}"
    path = f"{base.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _add_marker(df.sparkSession, base.rstrip("/"), version)
    return path


def read_published(spark: SparkSession, base: str) -> DataFrame:
    """The newest complete version of a published table."""
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"nothing published under {base}")
    return spark.read.parquet(f"{base.rstrip('/')}/{version}")

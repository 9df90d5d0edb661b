"""Where jobs put the tables they write for themselves.

Jobs that need a folder of their own (a rerun target, a stream's checkpoint,
a model) place it under the session's checkpoint folder, which on a cluster
is a shared file system every executor can reach. The setting is read from the
session; only a local-mode session without one gets a fresh local folder,
which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext.

    Taken from the context when it already has one, else from
    ``spark.checkpoint.dir``. Raises when neither is set on a cluster; a
    local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs write their work tables there"
            )
        root = tempfile.mkdtemp(prefix="orderpay-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for ``name`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table under the checkpoint folder, for results that are read several times."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

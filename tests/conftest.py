import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 table folders."""
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderpay-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("orderpay-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="orderpay-case-")

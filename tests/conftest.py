import os
import sys
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="tidemark-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    from pyspark.sql import SparkSession

    from tidemark.session import RECOMMENDED_CONF

    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        # Tests of bounded state read its row counts.
        .config("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def read_rows(spark, path):
    """Raw log rows as dicts, for the plain-Python oracles."""
    return [r.asDict() for r in spark.read.parquet(path).collect()]

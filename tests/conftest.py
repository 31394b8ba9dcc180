import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def folder(scale: str) -> str:
    """A table folder of the test data: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    if scale == "odd":
        return os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(DATA_DIR, "odd")) else os.path.join(DATA_DIR, "odd")
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tiercast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session

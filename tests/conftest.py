import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from cardlane.functions.tokens import KEY_ENV_VAR
from cardlane.settings import PUBLIC_TEST_KEY

os.environ.setdefault(KEY_ENV_VAR, PUBLIC_TEST_KEY)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cardlane-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardlane-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def envelope_rows(spark, rows):
    """Envelope DataFrame from (key, value, partition, offset, timestamp) tuples; text values
    are encoded as UTF-8."""
    import datetime as dt

    def b(v):
        if v is None or isinstance(v, (bytes, bytearray)):
            return v
        return v.encode("utf-8")

    data = [
        (b(k), b(v), "card-transactions", p, o, ts if isinstance(ts, dt.datetime) else dt.datetime.fromisoformat(ts))
        for k, v, p, o, ts in rows
    ]
    return spark.createDataFrame(
        data, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )

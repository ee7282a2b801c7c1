import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pulseboard.session import RECOMMENDED_CONF


def data_root(sf: str = "sf0.01") -> str:
    """Folder of one scale of the example tables, under ``TEST_DATA_DIR``."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package for the few pandas steps.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        [REPO] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])
    shared = tempfile.mkdtemp(prefix="pulseboard-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("pulseboard-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "6g")
               .config("spark.checkpoint.dir", shared))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")

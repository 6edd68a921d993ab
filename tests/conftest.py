import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_path(name: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or of the odd-rows copy."""
    path = os.path.join(DATA_DIR, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="cumulake-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cumulake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_path("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_path("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_path("odd")


@pytest.fixture(scope="session")
def sf01_or_001():
    return data_path("sf0.01")

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_dir():
    def pick(scale: str) -> str:
        path = os.path.join(data_root(), scale)
        if not os.path.isdir(path):
            pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
        return path
    return pick


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="adpulse-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("adpulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="adpulse-out-")

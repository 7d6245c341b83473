import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mercato-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("mercato-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "catalog"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="mercato-run-")

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from switchboard.session import apply_job_settings


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="switchboard-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("switchboard-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    apply_job_settings(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

import os

import pytest

from wayline.operators.runs import CHUNK_ROWS_CONF
from wayline.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Running hundreds of jobs in one JVM overflows the default code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from both UTC and the data's region to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_town():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def town():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_town():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(params=["whole", "in pieces"])
def any_group_size(request, spark):
    """Run a test twice: with the default chunk size, then with groups of more than 20 rows treated as oversized."""
    if request.param == "in pieces":
        spark.conf.set(CHUNK_ROWS_CONF, "20")
    yield
    spark.conf.unset(CHUNK_ROWS_CONF)

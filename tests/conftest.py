import os

import pytest
from pyspark.sql import SparkSession

from docktide.storage.warehouse import Warehouse
from tests import awkward_network
from tests.support import TABLE_SCHEMAS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # A time zone with daylight saving time exposes any step that treats wall-clock times as instants.
        .config("spark.sql.session.timeZone", "America/New_York")
        # A few trees are enough to learn the synthetic patterns in the test data.
        .config("spark.docktide.model.trees", "3")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_network.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def small_tasks(spark):
    """Set the task size for large aggregations and windows to 100 rows."""
    spark.conf.set("spark.docktide.maxTaskRows", "100")
    yield
    spark.conf.unset("spark.docktide.maxTaskRows")


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so that small inputs exercise the salting and slicing paths for large inputs."""
    overrides = {
        "spark.docktide.maxBroadcastRows": "0",
        "spark.docktide.maxGroupRows": "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

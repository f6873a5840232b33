import os

import pytest
from pyspark.sql import SparkSession

from pathcredit.operators.skew import HOT_KEY_ROWS
from pathcredit.schemas import INPUT_TABLES
from pathcredit.session import settings
from pathcredit.sources.inputs import Inputs
from pathcredit.sources.store import Store
from tests import samples

pytest.register_assert_rewrite("tests.comparison")

# Test tables are tiny, so compilation and bookkeeping overhead dominates without these settings.
TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=TEST_SPARK_CONF)
        # Use a large UTC offset to verify that no result depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def shop_data(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("shop"), samples.build_shop_tables()
    )


@pytest.fixture
def shop(spark, shop_data):
    return Inputs(spark, shop_data)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def shop_store(store, shop):
    store.adopt(shop, INPUT_TABLES)
    return store


@pytest.fixture
def hot_keys(spark):
    """Lower the hot-key threshold to 30 rows so that small tables use the skew-handling plans."""
    with settings(spark, {HOT_KEY_ROWS: "30"}):
        yield


@pytest.fixture
def two_partitions(spark):
    """Use two shuffle partitions for multi-stage jobs and streams (one state store per partition)."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield

import os
from pathlib import Path

import pytest

from tests import building, comparing
from tillhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tillhouse.session import SHARED_FOLDER_SETTING, session_builder

# Compilation dominates the runtime on small data, so use the cheapest JIT tier.
TEST_SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.default.parallelism": "2",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a non-UTC time zone to catch code that assumes UTC."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("tillhouse-tests")
        .master("local[*]")
        .config(map=TEST_SPARK_CONF)
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .config(SHARED_FOLDER_SETTING, str(temp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_at_scale(spark):
    """Create a session that simulates large data by disabling broadcasts and AQE coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample_net_lines(sample_dir):
    """Return the sample's net lines with all attributes, computed independently of Spark."""
    return (
        comparing.run_reference_sql("net_lines", sample_dir)
        .drop_columns("order_key")
        .to_pandas()
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return building.create_data_dir(
        tmp_path_factory.mktemp("awkward"),
        building.make_messy_lines(1500),
        building.make_messy_messages(600),
        building.make_messy_exports(),
    )

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from leafmill.session import local_session
from leafmill.settings import BROADCAST_BYTES, ROWS_PER_SALT_BUCKET, ROWS_PER_TILE
from leafmill.sources.locations import Location
from tests.samples import Inputs

# Pickle test parsers and models by value so they ship to executors with each task, like the library's own helpers.
cloudpickle.register_pickle_by_value(tests)

# Code compilation dominates the runtime on small inputs.
SHORT_JOB_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = SHORT_JOB_SPARK_CONF | {
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Use four threads, and allow one retry per failed task to mimic a cluster.
    session = local_session("4,2", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing all input tables."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def inputs(tmp_path: Path) -> Inputs:
    """Provide a directory of initially empty input tables."""
    return Inputs(tmp_path / "inputs")


@pytest.fixture
def out(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-scale code paths on small inputs: no broadcasts, salted keys, many tiles and batches."""
    conf = {
        BROADCAST_BYTES.name: "-1",
        ROWS_PER_SALT_BUCKET.name: "3",
        ROWS_PER_TILE.name: "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    }
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield
    for name in conf:
        spark.conf.unset(name)

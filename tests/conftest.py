import os

import pytest

from leadflow.session import build_session
from tests.support import made_up

pytest.register_assert_rewrite("tests.support.rows")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # Skip the optimising JIT compiler, which only adds overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone; this one has daylight saving time and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Small Arrow batches force the Python helpers to carry state across batch boundaries.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    session = build_session("local[3, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the medium-sized sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small synthetic dataset of mostly edge cases and return its path."""
    return made_up.write_recording(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write an empty dataset and return its path."""
    return made_up.write_recording(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def unmerged_shuffles(configure):
    """Simulate a large dataset with many shuffle partitions, no AQE coalescing and no automatic broadcast joins."""
    configure("spark.sql.shuffle.partitions", "24")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

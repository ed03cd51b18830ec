from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from changescope import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "changescope-tests",
        local_cores=os.cpu_count(),
        config={
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def shuffled_bytes(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs an action and reports its shuffle write size in bytes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure(action: Callable[[], object]) -> int:
        bytes_before = get_total_shuffle_bytes()
        action()
        return get_total_shuffle_bytes() - bytes_before

    return measure

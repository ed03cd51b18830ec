"""Verify that an incremental refresh matches a full rebuild from the merged log."""

import json
import random
from pathlib import Path
from statistics import mean

import pytest

from changescope import Settings, Warehouse
from changescope.plans.watchlist import normalize_watchlist
from changescope.sources.schemas import LANDED_PAYLOADS, RULES
from tests.builders import at, day, run, make_observation, sources, table, values

REPO_NAMES = [f"org/repo{number}" for number in range(1, 25)]
SHORT_WINDOW_SETTINGS = Settings(
    recent_days=2, baseline_days=5, spike_multiple=1.5, stale_after_days=4, min_score=1
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def traffic(spark):
    """Yield a function returning the session's cumulative file bytes read and written, including scratch tables."""
    # Vectored reads bypass the file system's counters.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    file_system_class = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem

    def get_io_bytes():
        fs_stats = list(file_system_class.getAllStatistics())
        return sum(stats.getBytesRead() for stats in fs_stats), sum(
            stats.getBytesWritten() for stats in fs_stats
        )

    yield get_io_bytes
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def test_single_period_write_avoids_shuffle(spark, warehouse, shuffled_bytes):
    build = warehouse.new_build()
    df = spark.range(500).toDF("github_repo_id")
    assert shuffled_bytes(lambda: build.write_periods("tails", df, day(8))) == 0
    assert list(build.periods("tails")) == [day(8)]
    assert values(build.table("tails")) == list(range(500))

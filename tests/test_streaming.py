"""Streaming tests. Each stream restarts from its checkpoint for every input batch, with a failure injected at the end of one batch."""

import json
import time
from pathlib import Path

import pytest
from changescope.sources.inputs import read_stream
from changescope.sources.schemas import FETCH_OUTCOMES, LANDED_PAYLOADS, OBSERVATIONS
from changescope.streaming import observations
from tests.builders import (
    at,
    day,
    model,
    outcome,
    run,
    make_observation,
    sources,
    table,
    values,
)


class ParquetStreamSource:
    def __init__(self, spark, folder, schema):
        self._spark = spark
        self._schema = schema
        self._path = folder / schema.name
        self._path.mkdir()
        self.stream = read_stream(spark, str(self._path), schema)

    def receive(self, *rows):
        table(self._spark, self._schema.ddl, rows).coalesce(1).write.mode(
            "append"
        ).parquet(str(self._path))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


def make_stream_with_unreadable_notes(spark, path, *rows):
    # Deliberately write the release notes as integers, so reading the column fails with a schema mismatch.
    observations_df = table(spark, OBSERVATIONS.ddl, rows).drop("latest_release_body")
    observations_df.selectExpr("*", "1 AS latest_release_body").write.parquet(str(path))
    return read_stream(spark, str(path), OBSERVATIONS)


def test_activity_alerts_do_not_read_release_notes(spark, tmp_path, folder):
    rows = [
        make_observation(1, day_offset, id=day_offset, repo_pushed_at=at(-178))
        for day_offset in (1, 2)
    ]
    observations.watch_activity(
        make_stream_with_unreadable_notes(spark, tmp_path / "log", *rows), folder
    ).awaitTermination()
    assert values(
        observations.activity_alerts(spark, folder), "detected_at", "change_type"
    ) == [(day(2), "went_stale")]


def test_critical_alerts_do_not_read_release_notes(spark, tmp_path, folder):
    stream = make_stream_with_unreadable_notes(
        spark,
        tmp_path / "log",
        make_observation(1, 1, id=1),
        make_observation(1, 2, id=2, is_archived=True),
    )
    observations.watch_critical_changes(stream, folder).awaitTermination()
    alerts = observations.critical_alerts(spark, folder)
    assert values(alerts.read(), *alerts.keys) == [(1, day(2), "archived")]

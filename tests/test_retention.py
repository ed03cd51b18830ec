"""Tests for build retention and cleanup. The builds use placeholder files instead of tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from changescope import Warehouse
from changescope.sources.builds import (
    CHECK_REPORT,
    PUBLISHED_MARKER,
    RESUME_POINT,
    RETIRED_MARKER,
)
from changescope.sources.schemas import DIMENSION, FACT, LOG_WRITES
from tests.builders import at, day, run, make_observation, sources, table, values


def make_build(warehouse, *markers):
    build = warehouse.new_build()
    for name in (
        f"{DIMENSION.name}/rows",
        f"{CHECK_REPORT}/rows",
        "notes by hand",
        *markers,
    ):
        build.mark(name)
    return build


def list_build_contents(build):
    return {path.name for path in Path(build.path).glob("[!._]*")}


def test_retention_cleans_up_own_builds_and_only_reports_builds_from_other_runs(
    spark, tmp_path
):
    other_run_build = make_build(Warehouse(spark, str(tmp_path)), PUBLISHED_MARKER)
    warehouse = Warehouse(spark, str(tmp_path), keep_builds=2)
    expired_build, retained_build, current_build = (
        make_build(warehouse, PUBLISHED_MARKER) for _ in range(3)
    )
    rejected_build = make_build(warehouse)
    warehouse.retire_builds()
    assert [build.has(RETIRED_MARKER) for build in warehouse.builds()] == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert (
        list_build_contents(expired_build)
        == list_build_contents(rejected_build)
        == {CHECK_REPORT, "notes by hand"}
    )
    assert all(
        DIMENSION.name in list_build_contents(build)
        for build in (other_run_build, retained_build, current_build)
    )
    assert warehouse.published().path == current_build.path
    assert warehouse.surplus() == [f"{other_run_build.path}/{DIMENSION.name}"]


def test_partitions_and_journal_entries_are_kept_while_a_retained_build_needs_them(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), keep_builds=1)
    build = None
    journal = warehouse.log.journal
    journal.subscribe()
    for version, weeks in enumerate([[day(1), day(8)], [day(8)], [day(8), day(15)]]):
        previous_build = build
        build = make_build(warehouse, PUBLISHED_MARKER)
        df = table(spark, "week date, edition int", [(week, version) for week in weeks])
        build.write_periods(FACT.name, df, F.col("week"), previous_build, weeks)
        build.write_note(RESUME_POINT, {"position": journal.position()})
        for _ in range(2):
            journal.announce(table(spark, LOG_WRITES.ddl, [("org/repo", day(version))]))
        warehouse.retire_builds()
    assert values(build.table(FACT.name)) == [(day(1), 0), (day(8), 2), (day(15), 2)]
    assert (
        len(list(tmp_path.glob("builds/*/periods/*/period*"))) == 3
        and warehouse.surplus() == []
    )
    assert sorted(entry.name for entry in tmp_path.glob("raw/*/_journal/[0-9]")) == [
        "5",
        "6",
    ]


def test_keep_builds_must_be_at_least_one(spark, tmp_path):
    with pytest.raises(ValueError, match="at least 1"):
        Warehouse(spark, str(tmp_path), keep_builds=0)

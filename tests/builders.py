"""Builders for small input tables. All names, payloads and release notes in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changescope import ChangeModel, Settings, Sources
from changescope.sources import schemas

Row = Mapping[str, Any] | Sequence[Any]

RULES = [
    ("bang", r"^[a-z]+!:", "conventional_commit", "a flagged subject"),
    ("gone", r"no longer (works|available)", "prose", "something is gone"),
    ("moving", r"(^|\n)#+ [^\n]*migration", "heading", "a section on moving"),
]


def day(number: int) -> date:
    """Return the date for a test day number. Day 1 is Monday, 2026-01-05."""
    return date(2026, 1, 4) + timedelta(days=number)


def at(number: int, hour: float = 6) -> datetime:
    return datetime.combine(day(number), time(), timezone.utc) + timedelta(hours=hour)


def table(spark: SparkSession, ddl: str, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    selected = df.select(*columns) if columns else df
    result = selected.orderBy(*selected.columns).toArrow()
    return (
        result[0].to_pylist()
        if result.num_columns == 1
        else list(zip(*(col.to_pylist() for col in result.columns)))
    )


def make_observation(
    repo: int | None,
    on: int,
    api_name: str | None = None,
    payload: Mapping | None = None,
    **columns: Any,
) -> dict:
    """Build an observation of ``repo`` for day number ``on``. The payload is null if ``repo`` is None."""
    name = columns.get("repo_full_name", f"org/repo{repo}")
    api_response = {"id": repo, "full_name": api_name or name, **(payload or {})}
    return {
        "repo_full_name": name,
        "category": "orchestration",
        "priority": "normal",
        "observed_at": at(on),
        "observed_date": day(on),
        "collector_version": "1",
        "is_archived": False,
        "raw_repo_payload": None if repo is None else json.dumps(api_response),
    } | columns


def run(on: int, **columns: Any) -> dict:
    counts = {
        "repos_attempted": 1,
        "repos_succeeded": 1,
        "repos_failed": 0,
        "repos_skipped": 0,
    }
    timestamps = {"started_at": at(on), "finished_at": at(on, 7)}
    return (
        {"collector_version": "1", "rate_limit_hit": False}
        | counts
        | timestamps
        | columns
    )


def make_landed_payload(
    landing_id: int,
    repo: int,
    on: int,
    api_fields: Mapping | None = None,
    **columns: Any,
) -> dict:
    name = columns.get("repo_full_name", f"org/repo{repo}")
    return {
        "landing_id": landing_id,
        "run_id": 1,
        "repo_full_name": name,
        "observed_at": at(on),
        "collector_version": "2",
        "repo_json": json.dumps(
            {"id": repo, "full_name": name, "archived": False, **(api_fields or {})}
        ),
    } | columns


def outcome(run_id: int, repo: str, status: str, on: int = 1, **columns: Any) -> dict:
    return {
        "run_id": run_id,
        "started_at": at(on),
        "collector_version": "2",
        "repo": repo,
        "status": status,
    } | columns


def _with_sequential_ids(rows: Iterable[Mapping], id_col: str) -> list[dict]:
    return [{id_col: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def log(spark: SparkSession, observations: Iterable[Mapping]) -> DataFrame:
    return table(
        spark, schemas.OBSERVATIONS.ddl, _with_sequential_ids(observations, "id")
    )


def sources(
    spark: SparkSession,
    observations: Iterable[Mapping] = (),
    runs: Iterable[Mapping] = (),
    landed: Iterable[Mapping] = (),
    outcomes: Iterable[Mapping] = (),
    watched: Iterable[str] = ("org/repo1", "org/repo2", "org/repo3"),
) -> Sources:
    entries = ({"repo": name, "category": "orchestration"} for name in watched)
    return Sources(
        spark,
        repo_observations=log(spark, observations),
        collection_runs=table(
            spark, schemas.RUNS.ddl, _with_sequential_ids(runs, "run_id")
        ),
        landed_payloads=table(spark, schemas.LANDED_PAYLOADS.ddl, landed),
        fetch_outcomes=table(spark, schemas.FETCH_OUTCOMES.ddl, outcomes),
        watchlist=table(
            spark, schemas.WATCHLIST.ddl, _with_sequential_ids(entries, "entry_no")
        ),
        breaking_markers=table(spark, schemas.RULES.ddl, RULES),
    )


def model(
    spark: SparkSession,
    observations: Iterable[Mapping],
    runs: Iterable[Mapping] = (),
    **settings: Any,
):
    return ChangeModel(
        sources(spark, observations, runs),
        Settings(**settings),
        stored=["daily", "events", "digest"],
    )


def of(df: DataFrame, repo: int) -> DataFrame:
    return df.where(f"github_repo_id = {repo}")

"""Schema definitions for all input tables and marts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_COLUMN_PATTERN = re.compile(r"(\w+) (\S+?)( NOT NULL)?(?:,\s|\s*\Z)")


@dataclass(frozen=True)
class TableSchema:
    """A table name and its comma-separated column definitions, each of the form ``name type [NOT NULL]``.

    Parquet does not enforce NOT NULL, so required columns are validated by data quality checks.
    """

    name: str
    declaration: str

    @property
    def types(self) -> dict[str, str]:
        return {
            column: data_type
            for column, data_type, _ in _COLUMN_PATTERN.findall(self.declaration)
        }

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [
            column
            for column, _, not_null in _COLUMN_PATTERN.findall(self.declaration)
            if not_null
        ]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order, filling missing optional columns with null."""
        expected = {*df.columns, *self.required}
        return df.selectExpr(
            *(
                name if name in expected else f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            )
        )

    def rows(self, spark: SparkSession, values: Iterable[Sequence] = ()) -> DataFrame:
        """Create a small or empty DataFrame as a local relation, which avoids starting a Python worker."""
        schema = StructType.fromDDL(self.ddl)
        records = [dict(zip(schema.names, row)) for row in values]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    def plus(self, declaration: str) -> TableSchema:
        """Return a copy of this schema with additional columns."""
        return TableSchema(self.name, f"{self.declaration.rstrip()}, {declaration}")


OBSERVATIONS = TableSchema(
    "repo_observations",
    """
    id bigint NOT NULL, repo_full_name string NOT NULL, category string, priority string,
    observed_at timestamp NOT NULL, observed_date date NOT NULL, collector_version string NOT NULL,
    stars int, forks int, open_issues int, subscribers int,
    license_spdx string, is_archived boolean, is_disabled boolean, is_fork boolean, default_branch string,
    description string, homepage string, topics array<string>, primary_language string, size_kb int,
    repo_created_at timestamp, repo_pushed_at timestamp, repo_updated_at timestamp,
    latest_release_tag string, latest_release_name string, latest_release_published_at timestamp,
    latest_release_is_prerelease boolean, latest_release_body string, latest_release_body_sha256 string,
    raw_repo_payload string, raw_release_payload string
    """,
)

RUNS = TableSchema(
    "collection_runs",
    """
    run_id bigint NOT NULL, started_at timestamp NOT NULL, finished_at timestamp,
    collector_version string NOT NULL, repos_attempted int NOT NULL, repos_succeeded int NOT NULL,
    repos_failed int NOT NULL, repos_skipped int NOT NULL, rate_limit_hit boolean NOT NULL,
    rate_limit_remaining int, notes string
    """,
)

WATCHLIST = TableSchema(
    "watchlist",
    "entry_no bigint NOT NULL, repo string, category string, priority string, notes string",
)

LANDED_PAYLOADS = TableSchema(
    "landed_payloads",
    """
    landing_id bigint NOT NULL, run_id bigint, repo_full_name string, observed_at timestamp,
    collector_version string, repo_json string, release_json string
    """,
)

FETCH_OUTCOMES = TableSchema(
    "fetch_outcomes",
    """
    run_id bigint NOT NULL, started_at timestamp NOT NULL, finished_at timestamp,
    collector_version string NOT NULL, repo string NOT NULL, status string NOT NULL, remaining int
    """,
)

RULES = TableSchema(
    "breaking_markers",
    "marker_id string NOT NULL, pattern string NOT NULL, marker_kind string, description string",
)

STATE_LOOKUPS = TableSchema(
    "state_lookups", "lookup_id bigint NOT NULL, repo_full_name string, as_of_date date"
)

RELEASE_REVIEWS = TableSchema(
    "release_reviews",
    """
    review_id bigint NOT NULL, repo_full_name string, release_tag string, is_breaking boolean,
    reviewed_at timestamp NOT NULL
    """,
)

# The stored log records each row's source landing, so batches can be merged in any order.
STORED_LOG = OBSERVATIONS.plus("landing_id bigint")
# The id and name from a row's payload, precomputed in the stored log.
IDENTITY = "struct<id:string,full_name:string>"
IDENTIFIED_LOG = STORED_LOG.plus(f"api_identity {IDENTITY}")
# The keys that the log's journal records for each load.
LOG_WRITES = TableSchema(
    "log_writes", "repo_full_name string NOT NULL, observed_date date NOT NULL"
)

QUARANTINE = LANDED_PAYLOADS.plus("reason string")

HISTORY = TableSchema(
    "state_history",
    """
    github_repo_id bigint NOT NULL, state_sequence bigint NOT NULL, valid_from date NOT NULL, valid_to date,
    last_observed_date date NOT NULL, days_observed_in_state bigint NOT NULL, is_initial_state boolean NOT NULL,
    is_current_state boolean NOT NULL, repo_full_name string NOT NULL, repo_owner string NOT NULL,
    repo_name string NOT NULL, api_full_name string, license_spdx string, is_archived boolean, is_disabled boolean,
    is_fork boolean, default_branch string, description string, homepage string, primary_language string,
    category string, priority string, topics string, repo_created_at timestamp, repo_pushed_at timestamp
    """,
)

DIMENSION = TableSchema(
    "dim_repos",
    """
    github_repo_id bigint NOT NULL, repo_full_name string NOT NULL, api_full_name string, repo_owner string,
    repo_name string, category string NOT NULL, priority string, license_spdx string,
    is_archived boolean NOT NULL, is_fork boolean, default_branch string, description string, homepage string,
    primary_language string, topics string, repo_created_at timestamp, repo_pushed_at timestamp,
    stars int, forks int, open_issues int, days_since_push int, is_stale boolean NOT NULL,
    current_state_since date, last_observed_date date, days_tracked bigint NOT NULL,
    total_change_events bigint NOT NULL, material_change_events bigint NOT NULL, last_change_detected_at date,
    missing_observation_days bigint NOT NULL, is_renamed_from_config boolean NOT NULL,
    was_archived_before_tracking boolean
    """,
)

FACT = TableSchema(
    "fct_change_events",
    """
    github_repo_id bigint NOT NULL, detected_at date NOT NULL, change_type string NOT NULL,
    change_key string NOT NULL, repo_full_name string NOT NULL, category string, priority string,
    detected_week date NOT NULL, detected_month date NOT NULL, detected_iso_year int, detected_iso_week int,
    source_model string NOT NULL, before_value string, after_value string, evidence string NOT NULL,
    base_materiality string NOT NULL, materiality string NOT NULL, materiality_score int NOT NULL,
    priority_adjustment int, abandonment_adjustment int, days_since_push int
    """,
)

DIGEST = TableSchema(
    "agg_weekly_digest",
    """
    detected_week date NOT NULL, github_repo_id bigint NOT NULL, change_type string NOT NULL,
    detected_iso_year int, detected_iso_week int, digest_rank bigint NOT NULL, repo_full_name string NOT NULL,
    category string, priority string, materiality string NOT NULL, materiality_score int, detected_at date,
    event_count bigint NOT NULL, before_value string, after_value string, evidence string NOT NULL,
    week_missing_observations bigint NOT NULL, week_repos_with_gaps bigint, week_dates_with_gaps bigint
    """,
)

PULSE = TableSchema(
    "agg_category_pulse",
    """
    pulse_week date NOT NULL, category string NOT NULL, repos_observed bigint NOT NULL,
    stars_gained bigint NOT NULL, repos_stale bigint, avg_days_since_push decimal(18,1), change_events bigint,
    releases bigint NOT NULL, breaking_releases bigint NOT NULL, repos_went_stale bigint, repos_archived bigint,
    material_events bigint, missing_observations bigint NOT NULL, repos_with_gaps bigint
    """,
)

TIMELINE = TableSchema(
    "agg_repo_timeline",
    """
    github_repo_id bigint NOT NULL, timeline_month date NOT NULL, repo_full_name string, category string,
    priority string, last_observed_in_month date, days_observed bigint NOT NULL,
    missing_observation_days bigint NOT NULL, stars_at_month_end int, stars_gained_in_month bigint,
    forks_at_month_end int, open_issues_at_month_end int, days_since_push_at_month_end int,
    is_stale_at_month_end boolean, change_events bigint, releases bigint, material_events bigint,
    change_types string
    """,
)

INPUTS = (
    OBSERVATIONS,
    RUNS,
    WATCHLIST,
    LANDED_PAYLOADS,
    FETCH_OUTCOMES,
    RULES,
    STATE_LOOKUPS,
    RELEASE_REVIEWS,
)
MARTS = (DIMENSION, FACT, DIGEST, PULSE, TIMELINE)

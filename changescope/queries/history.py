"""Queries for the staged logs and repository state history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changescope.jobs.history import rebuild_history, update_history
from changescope.operators import history
from changescope.operators.keyed import latest_per_key
from changescope.plans import staging
from changescope.plans.ingest import validate_payloads, get_latest_writes
from changescope.plans.model import ChangeModel
from changescope.plans.watchlist import normalize_watchlist
from changescope.sources.inputs import Sources
from changescope.sources.schemas import HISTORY
from changescope.sources.scratch import materialize, create_scratch_folder, store
from changescope.sources.warehouse import history_table
from changescope.vocabulary import DATE_COL, LABEL_COLUMNS, REPO_ID_COL


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each observation with its repository id, API name, parsed owner and name, and sorted topics."""
    return staging.stage_observations(Sources(spark, data_dir).observations).select(
        """observation_id github_repo_id repo_full_name api_full_name repo_owner repo_name api_repo_owner category
           priority observed_at observed_date collector_version stars forks open_issues license_spdx is_archived
           is_disabled is_fork default_branch description homepage topics primary_language repo_created_at
           repo_pushed_at latest_release_tag""".split()
    )


def stage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each collector run with its UTC date and flags for partial and incomplete runs."""
    return staging.stage_runs(Sources(spark, data_dir).runs)


def _load_dedup_status(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    staged_df = staging.stage_observations(Sources(spark, data_dir).observations)
    return staging.with_dedup_status(
        materialize(
            staged_df.select(REPO_ID_COL, DATE_COL, "observation_id", *columns),
            "staged",
        )
    )


def repo_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations by repository id and date, writing excluded rows to a table with their reasons."""
    dedup_status_df = _load_dedup_status(spark, data_dir, *LABEL_COLUMNS, "stars")
    store(
        staging.set_aside_observations(dedup_status_df),
        f"{create_scratch_folder(spark, 'set_aside')}/observations",
    )
    return dedup_status_df.filter("set_aside_reason IS NULL").drop(
        "set_aside_reason", "chosen_id"
    )


def set_aside_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations excluded from history because their repository id is missing or duplicated that day."""
    return staging.set_aside_observations(
        _load_dedup_status(spark, data_dir, "repo_full_name")
    )


def state_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fingerprint of each observation's tracked state and the number of observations sharing it."""
    return staging.state_fingerprints(
        staging.stage_observations(Sources(spark, data_dir).observations)
    )


def state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's SCD Type 2 history, with one row per period of unchanged state."""
    return HISTORY.conform(ChangeModel(Sources(spark, data_dir), stored=()).history)


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named repository's state as of the requested date for each point-in-time lookup."""
    state_columns = """github_repo_id state_sequence valid_from valid_to api_full_name license_spdx is_archived
                default_branch category""".split()
    history_df = state_history(spark, data_dir).select("repo_full_name", *state_columns)
    lookups_df = Sources(spark, data_dir).lookups
    joined_df = history.state_as_of(
        history_df,
        lookups_df,
        "repo_full_name",
        "as_of_date",
        "lookup_id",
        tie_break=REPO_ID_COL,
    )
    return joined_df.selectExpr(
        *lookups_df.columns, "valid_from IS NOT NULL AS is_found", *state_columns
    )


def history_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, merge in the landed payloads and return every period with its merge action."""
    sources = Sources(spark, data_dir)
    table = history_table(
        spark, f"{create_scratch_folder(spark, 'history')}/{HISTORY.name}"
    )
    rebuild_history(table, sources.observations)
    batch_df = get_latest_writes(
        validate_payloads(sources.landed, normalize_watchlist(sources.watchlist))
    )
    diff_df = update_history(
        table, sources.observations, materialize(batch_df, "batch")
    )
    output_columns = """state_sequence valid_to last_observed_date days_observed_in_state api_full_name license_spdx
               is_archived category priority""".split()
    is_unchanged = " AND ".join(
        f"old.{column} <=> new.{column}" for column in output_columns
    )
    affected_df = diff_df.selectExpr(
        *table.keys,
        f"if({is_unchanged}, 'kept', action) AS action",
        *(f"coalesce(new, old).{column} AS {column}" for column in output_columns),
    )
    unaffected_df = (
        table.read()
        .join(diff_df, table.keys, "left_anti")
        .selectExpr(*table.keys, "'kept' AS action", *output_columns)
    )
    return affected_df.unionByName(unaffected_df)


def customer_order_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the history operator to orders, tracking the status and priority of each customer's last order per day."""
    spec = history.HistorySpec(
        "o_custkey", "order_date", tracked=["o_orderstatus", "o_orderpriority"]
    )
    orders_df = spark.read.parquet(f"{data_dir}/orders.parquet").withColumn(
        spec.day, F.to_date("o_orderdate")
    )
    daily_df = latest_per_key(
        orders_df.dropna(subset=[spec.key, spec.day]),
        [spec.key, spec.day],
        ["o_orderkey"],
    )
    period_columns = (
        "state_sequence",
        "valid_from",
        "valid_to",
        "last_observed_date",
        "days_observed_in_state",
    )
    return history.state_history(daily_df, spec).select(
        spec.key, *period_columns, *spec.tracked
    )

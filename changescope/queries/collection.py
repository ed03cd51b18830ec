"""Queries for the watchlist, landed payloads and the two raw logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changescope.jobs import collect, upkeep
from changescope.plans import ingest, watchlist
from changescope.sources.inputs import Sources, read_table, table_path
from changescope.sources.log import read_log
from changescope.sources.rule_files import write_rules
from changescope.sources.schemas import LANDED_PAYLOADS, RUNS, WATCHLIST
from changescope.sources.scratch import create_scratch_folder, store
from changescope.sources.warehouse import Warehouse


def watchlist_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the watchlist: trim names, deduplicate by name and fill in defaults."""
    return watchlist.normalize_watchlist(Sources(spark, data_dir).watchlist)


def watchlist_skipped_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist entries with a duplicate or missing name, for maintainer review."""
    return watchlist.skipped_entries(Sources(spark, data_dir).watchlist)


def watchlist_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist entries that were never observed, were removed, or changed since the last observation."""
    sources = Sources(spark, data_dir)
    return watchlist.watchlist_drift(
        watchlist.normalize_watchlist(sources.watchlist), sources.observations
    )


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid landed payload into a typed observation."""
    sources = Sources(spark, data_dir)
    return ingest.flatten_payloads(
        sources.landed, watchlist.normalize_watchlist(sources.watchlist)
    )


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid payloads in full to a quarantine table and list them with their rejection reasons."""
    sources = Sources(spark, data_dir)
    validated_df = ingest.validate_payloads(
        sources.landed, watchlist.normalize_watchlist(sources.watchlist)
    )
    quarantine_df = store(
        ingest.get_quarantined_payloads(validated_df),
        f"{create_scratch_folder(spark, 'quarantine')}/payloads",
    )
    return quarantine_df.select(
        "landing_id", "run_id", "repo_full_name", "observed_at", "reason"
    )


def collect_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job on a stored copy of the log and return that log with each row's upsert action."""
    log_df = Sources(spark, data_dir).observations
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    upkeep.seed_log(log_df, warehouse.log, archived=True)
    collect.collect(
        spark,
        watchlist_path=table_path(data_dir, WATCHLIST),
        landing_path=table_path(data_dir, LANDED_PAYLOADS),
        log_path=warehouse.log.path,
        quarantine_path=warehouse.quarantine_path,
    )
    is_existing = f"id <= {ingest.get_max_id(log_df)}"
    return warehouse.log.read().selectExpr(
        "repo_full_name",
        "observed_date",
        "id",
        f"CASE WHEN landing_id IS NULL THEN 'kept' WHEN {is_existing} THEN 'updated' ELSE 'inserted' END AS action",
        *"""category priority observed_at collector_version stars forks license_spdx is_archived description
            repo_pushed_at latest_release_tag latest_release_body_sha256""".split(),
    )


def collect_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the runs in the fetch outcomes to a stored copy of the run log and return that log."""
    sources = Sources(spark, data_dir)
    path = f"{create_scratch_folder(spark, 'run_log')}/{RUNS.name}"
    store(sources.runs, path)
    collect.record_runs(sources.outcomes, path)
    return (
        read_table(spark, path, RUNS)
        .join(sources.runs.selectExpr("run_id", "false AS is_new"), "run_id", "left")
        .selectExpr(
            "run_id", "nvl(is_new, true) AS is_new", "* EXCEPT (run_id, is_new, notes)"
        )
    )


def collect_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each watchlist name resolves, redirects or is not found, without writing anything."""
    sources = Sources(spark, data_dir)
    return ingest.verify_watchlist(
        watchlist.normalize_watchlist(sources.watchlist),
        sources.landed,
        sources.outcomes,
    )


def collect_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the watchlist for resuming the latest collection and return its entries with their pending reasons."""
    pending_df = collect.plan_restart(
        Sources(spark, data_dir),
        f"{create_scratch_folder(spark, 'restart')}/{WATCHLIST.name}",
    )
    return pending_df.selectExpr(
        "repo AS repo_full_name",
        "collection_date",
        "entry_no",
        "category",
        "priority",
        "pending_reason",
    )


def raw_log_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both raw logs into a separate warehouse and return summary statistics for the copy."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    upkeep.copy_raw_logs(Sources(spark, data_dir), warehouse, archived=True)
    return upkeep.summarize_raw_logs(warehouse)


def log_range_scan(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2025, 12, 1),
    until: date = date(2025, 12, 31),
) -> DataFrame:
    """Write the log partitioned by date, then read back the range ``since`` to ``until``, inclusive."""
    log_table = Warehouse(spark, create_scratch_folder(spark, "warehouse")).log
    upkeep.seed_log(Sources(spark, data_dir).observations, log_table)
    return read_log(spark, log_table.path, since, until).select(
        """id repo_full_name category priority observed_at observed_date collector_version stars is_archived
           description homepage topics repo_pushed_at latest_release_tag""".split()
    )


def marker_rules_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rules as CSV, load that file into a rule table and report each rule's validation errors."""
    folder = create_scratch_folder(spark, "rules")
    write_rules(Sources(spark, data_dir).rules, f"{folder}/csv")
    return upkeep.load_rules(spark, f"{folder}/csv", folder)

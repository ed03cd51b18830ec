"""Queries for data quality checks, source freshness and reconciliation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from changescope.functions.dates import noon_utc
from changescope.operators.checks import CheckRun, schema_report
from changescope.plans import quality
from changescope.plans.model import SHARED_TABLES, ChangeModel
from changescope.plans.staging import stage_observations, stage_runs
from changescope.queries.marts import weekly_event_groups
from changescope.settings import DEFAULTS, Settings
from changescope.sources.inputs import Sources, last_observed_day
from changescope.sources.schemas import DIMENSION, FACT
from changescope.sources.scratch import materialize, create_scratch_folder
from changescope.vocabulary import DATE_COL, LABEL_COLUMNS, REPO_ID_COL


def check_sources(sources: Sources) -> CheckRun:
    """Return a check run for the raw logs, exposing the report and violating rows."""
    staged_df = stage_observations(sources.observations).select(
        "observation_id", REPO_ID_COL, DATE_COL, *LABEL_COLUMNS
    )
    return CheckRun(
        quality.SOURCE_CHECKS,
        {"staged": materialize(staged_df, "staged"), "runs": sources.runs},
    )


def check_models(sources: Sources, settings: Settings = DEFAULTS) -> CheckRun:
    """Return a check run for history, events, signals and gaps, exposing the report and violating rows."""
    return CheckRun(quality.MODEL_CHECKS, ChangeModel(sources, settings))


def check_marts(sources: Sources, settings: Settings = DEFAULTS) -> CheckRun:
    """Return a check run for the five stored marts, exposing the report and violating rows."""
    return CheckRun(
        quality.mart_checks(settings), _build_model_with_stored_marts(sources, settings)
    )


def _build_model_with_stored_marts(sources: Sources, settings: Settings) -> ChangeModel:
    model = ChangeModel(
        sources,
        settings,
        SHARED_TABLES,
        marts_folder=create_scratch_folder(sources.spark, "marts"),
    )
    model.marts()
    return model


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate required values, keys and accepted values in the raw logs."""
    return check_sources(Sources(spark, data_dir)).report().drop("table_name")


def source_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row or duplicate key that fails a raw log check, as JSON."""
    return check_sources(Sources(spark, data_dir)).violation_log().drop("table_name")


def model_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the invariants of the derived history, events, signals and gaps."""
    return check_models(Sources(spark, data_dir), settings).report().drop("table_name")


def mart_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the checks that determine whether the marts can be published."""
    return check_marts(Sources(spark, data_dir), settings).report().drop("table_name")


def structure_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate required columns, surrogate keys and accepted values in the rules and every derived table."""
    return CheckRun(
        quality.STRUCTURE_CHECKS,
        _build_model_with_stored_marts(Sources(spark, data_dir), settings),
    ).report()


def mart_schema_contract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the dimension and fact tables, then compare their Parquet schemas with the declared schemas."""
    folder = create_scratch_folder(spark, "marts")
    ChangeModel(Sources(spark, data_dir), settings, marts_folder=folder).marts(
        DIMENSION, FACT
    )
    dimension_report_df, fact_report_df = (
        schema_report(spark.read.parquet(f"{folder}/{mart.name}"), mart)
        for mart in (DIMENSION, FACT)
    )
    return dimension_report_df.unionByName(fact_report_df)


def archived_major_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return repositories with both an archive event and a major release in the same digest week."""
    return quality.archived_major_conflicts(
        weekly_event_groups(spark, data_dir, settings)
    )


def source_freshness(
    spark: SparkSession, data_dir: str, days: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report both sources' freshness at noon UTC on the log's latest date and following days, assuming no new data."""
    sources = Sources(spark, data_dir)
    last_day = last_observed_day(sources.observations)
    check_times = (
        [noon_utc(last_day + timedelta(days=offset)) for offset in range(days)]
        if last_day
        else []
    )
    return quality.source_freshness(sources, check_times, settings)


def run_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the counts reported by collector runs against the observation log for each day."""
    sources = Sources(spark, data_dir)
    return quality.reconcile_runs(sources.observations, stage_runs(sources.runs))

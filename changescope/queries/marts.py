"""Queries for the marts, their build jobs and the dashboard."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changescope.functions.dates import noon_utc, utc_date
from changescope.jobs.daily import run_day
from changescope.jobs.transform import build_warehouse, summarize_marts
from changescope.jobs.trial import build_marts, build_trial, compare_digests
from changescope.jobs.upkeep import copy_raw_logs
from changescope.plans import dashboard, marts
from changescope.plans.model import ChangeModel
from changescope.session import run_concurrently
from changescope.settings import DEFAULTS, Settings
from changescope.sources.inputs import Sources, last_observed_day
from changescope.sources.schemas import DIGEST
from changescope.sources.scratch import create_scratch_folder
from changescope.sources.warehouse import Warehouse

# Looser thresholds, so that more changes qualify for the digest and are detected earlier.
TRIAL_SETTINGS = Settings(
    min_score=1,
    stale_after_days=90,
    abandoned_after_days=120,
    spike_multiple=2,
    baseline_days=60,
)


def weekly_event_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group events that meet the digest threshold by week, repository and change type."""
    return ChangeModel(
        Sources(spark, data_dir), settings, stored=["turning_points"]
    ).event_groups


def weekly_digest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each week's changes ranked by importance, with evidence and the week's coverage gaps."""
    return ChangeModel(
        Sources(spark, data_dir), settings, stored=["turning_points"]
    ).digest


def repo_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each repository's current state, latest counters, and event and gap totals."""
    return ChangeModel(Sources(spark, data_dir), settings).dimension


def category_pulse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate activity, events and gaps by week and category."""
    return ChangeModel(Sources(spark, data_dir), settings).pulse


def repo_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a monthly summary for each repository."""
    return ChangeModel(Sources(spark, data_dir), settings).timeline


def _scheduled_transform_time(run_date: date | None) -> datetime:
    """Return the scheduled transform time for a date. Empty sources have no date, so default arbitrarily to today."""
    return noon_utc(run_date or date.today())


def warehouse_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build, validate and publish all five marts, then return summary statistics for the stored tables."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    result = build_warehouse(
        sources,
        warehouse,
        _scheduled_transform_time(last_observed_day(sources.observations)),
        settings,
    )
    return summarize_marts(result.build)


def threshold_trial_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    trial_settings: Settings = TRIAL_SETTINGS,
) -> DataFrame:
    """Build the marts with the current and trial thresholds, then compare the digests row by row."""
    sources = Sources(spark, data_dir)
    production = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    trial_path = create_scratch_folder(spark, "trial")
    baseline_result, trial_result = run_concurrently(
        spark,
        lambda: build_marts(sources, production, settings),
        lambda: build_trial(sources, production, trial_path, trial_settings),
    )
    return compare_digests(baseline_result.build, trial_result.build)


def daily_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the latest collection day on a copy of the logs, pausing after the load, and return the digest mart."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    copy_raw_logs(sources, warehouse, archived=True)
    now = _scheduled_transform_time(
        sources.outcomes.agg(utc_date(F.max("started_at"))).first()[0]
    )
    run_day(sources, warehouse, now, settings, through="collect")
    run_day(sources, warehouse, now, settings)
    digest_df = warehouse.published().table(DIGEST.name)
    return digest_df.select(
        """detected_week github_repo_id change_type digest_rank repo_full_name category priority materiality
           detected_at event_count before_value after_value week_missing_observations""".split()
    )


def dashboard_headline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dashboard's six headline metrics."""
    model = ChangeModel(Sources(spark, data_dir), settings)
    return dashboard.headline(model.dimension, model.events)


def pulse_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return material event counts and stars gained by week and category."""
    return dashboard.pulse_series(category_pulse(spark, data_dir, settings))


def latest_pulse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest week's metrics per category, most active first."""
    return dashboard.latest_pulse(category_pulse(spark, data_dir, settings))


def collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing observations and affected repositories for each week in the category pulse."""
    model = ChangeModel(Sources(spark, data_dir))
    return dashboard.collection_health(
        marts.with_pulse_gaps(marts.build_pulse_grid(model.spells), model.gaps)
    )


def change_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all change events, most recent and most important first."""
    model = ChangeModel(
        Sources(spark, data_dir), settings, stored=["turning_points", "events"]
    )
    return dashboard.change_feed(model.events)


def change_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events by change type and materiality."""
    return dashboard.change_mix(
        ChangeModel(
            Sources(spark, data_dir), settings, stored=["turning_points"]
        ).events
    )


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 repositories that gained the most stars in the latest month."""
    return dashboard.top_gainers(
        marts.monthly_activity(ChangeModel(Sources(spark, data_dir), stored=()).spells)
    )


def timeline_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all monthly repository summaries, ordered by most recent month and then by activity."""
    return dashboard.timeline_feed(repo_timeline(spark, data_dir, settings))


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and date range of the raw logs, for reconciliation against a copy."""
    sources = Sources(spark, data_dir)
    return dashboard.log_summary(sources.observations, sources.runs)

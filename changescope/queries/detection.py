"""Queries for releases, activity signals, change events and collection gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changescope.operators.rules import compile_rules
from changescope.plans import coverage, events, releases
from changescope.plans.model import ChangeModel
from changescope.settings import DEFAULTS, Settings
from changescope.sources.inputs import Sources
from changescope.vocabulary import LABEL_COLUMNS, REPO_ID_COL

_EVENT_COLUMNS = (
    REPO_ID_COL,
    "detected_at",
    *LABEL_COLUMNS,
    "change_type",
    "base_materiality",
    "before_value",
    "after_value",
)


def metadata_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return renames, licence and branch changes, archiving and other edits, with before/after values and evidence."""
    return ChangeModel(Sources(spark, data_dir), stored=()).metadata_changes.select(
        *events.EVENT_KEY,
        *LABEL_COLUMNS,
        "base_materiality",
        "changed_attribute",
        "before_value",
        "after_value",
        "evidence",
    )


def version_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each release tag into version numbers, component prefix, prerelease label and CalVer flag."""
    return releases.version_catalog(Sources(spark, data_dir).observations)


def breaking_marker_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rules and matched line for each distinct release note."""
    sources = Sources(spark, data_dir)
    return releases.find_marker_matches(
        sources.observations, compile_rules(sources.rules)
    )


def release_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each new release tag as breaking, major, minor, patch or unclassified."""
    return ChangeModel(Sources(spark, data_dir), stored=()).releases.select(
        *_EVENT_COLUMNS,
        *"""release_name release_published_at is_github_prerelease is_calver_tag major minor patch tag_prefix
            prerelease_label matched_marker_ids matched_text evidence""".split(),
    )


def activity_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily star growth with spike and stale flags for each repository."""
    return ChangeModel(Sources(spark, data_dir), settings, stored=()).signals


def went_stale_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an event each time a repository crosses the threshold for days without a push."""
    model = ChangeModel(Sources(spark, data_dir), settings, stored=())
    return events.detect_stale_events(model.daily, settings).select(
        *_EVENT_COLUMNS, "days_since_push", "evidence"
    )


def star_spike_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an event each time recent star growth rises above the configured multiple of the baseline."""
    model = ChangeModel(Sources(spark, data_dir), settings, stored=())
    return events.detect_spike_events(model.daily).select(
        *_EVENT_COLUMNS,
        "stars",
        "days_of_history",
        "stars_per_day_recent",
        "stars_per_day_baseline",
        "multiple",
        "evidence",
    )


def change_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fact table of detected changes, with scores, evidence and calendar buckets."""
    return ChangeModel(
        Sources(spark, data_dir), settings, stored=["turning_points"]
    ).events


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository and date missing an expected observation, with the reason."""
    return ChangeModel(Sources(spark, data_dir), stored=()).explained_gaps.select(
        REPO_ID_COL,
        "missing_date",
        *LABEL_COLUMNS,
        *"collector_ran_that_day run_was_partial run_was_incomplete run_hit_rate_limit gap_reason".split(),
    )


def gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing observations by week, week and category, repository, and repository and month."""
    return coverage.gap_summary(
        ChangeModel(Sources(spark, data_dir), stored=["outages"]).gaps
    )


def outage_spans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return spans of consecutive missing days and the number of changes detected when each ended."""
    model = ChangeModel(Sources(spark, data_dir), settings, stored=["turning_points"])
    return coverage.outage_report(model.explained_gaps, model.events, model.last_day)


def week_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repositories, observations and observed days in each week."""
    return coverage.week_coverage(
        ChangeModel(Sources(spark, data_dir), stored=()).staged.dropna(
            subset=REPO_ID_COL
        )
    )

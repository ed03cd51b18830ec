"""Analytical queries on owners, releases, topics, repository relationships, payloads and what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changescope.analysis import (
    estimates,
    kinship,
    payloads,
    portfolio,
    shipping,
    topics,
    tuning,
)
from changescope.jobs import upkeep
from changescope.operators.rules import compile_rules
from changescope.plans.ingest import validate_payloads, get_latest_writes
from changescope.plans.model import ChangeModel
from changescope.plans.staging import repo_days, stage_observations
from changescope.plans.watchlist import normalize_watchlist
from changescope.settings import DEFAULTS, Settings
from changescope.sources.inputs import Sources
from changescope.sources.scratch import create_scratch_folder


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).observations


def _lazy_model(spark: SparkSession, data_dir: str) -> ChangeModel:
    return ChangeModel(Sources(spark, data_dir), stored=())


def license_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize license transitions per category, including how many were reverted."""
    return portfolio.license_moves(_lazy_model(spark, data_dir).metadata_changes)


def quiet_after_transfer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find repositories that became inactive after an ownership transfer."""
    return portfolio.quiet_after_transfer(
        repo_days(stage_observations(_log(spark, data_dir))), settings
    )


def preexisting_conditions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find repositories that were already archived, moved or stale when tracking began."""
    return portfolio.preexisting_conditions(
        stage_observations(_log(spark, data_dir)), settings
    )


def owner_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize reach, growth, events and the top repository per owner and month."""
    model = ChangeModel(Sources(spark, data_dir), settings)
    return portfolio.owner_rollup(model.daily, model.events)


def release_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute release and breaking-release frequency per repository, and flag those that push without releasing."""
    model = _lazy_model(spark, data_dir)
    return shipping.release_cadence(
        model.daily, model.sources.observations, model.rules
    )


def component_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each versioned release against the previous tag of the same component."""
    return shipping.component_releases(
        repo_days(stage_observations(_log(spark, data_dir)))
    )


def release_note_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find release notes edited after publication, and flag edits that made the release breaking."""
    sources = Sources(spark, data_dir)
    days_df = repo_days(
        stage_observations(shipping.with_notes_hash(sources.observations))
    )
    return shipping.release_note_edits(
        days_df, sources.observations, compile_rules(sources.rules)
    )


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute release detection latency per week."""
    return shipping.detection_delay(
        repo_days(stage_observations(_log(spark, data_dir)))
    )


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repository counts, adoptions, removals and star growth per week and topic."""
    return topics.topic_trends(repo_days(stage_observations(_log(spark, data_dir))))


def approx_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics that appear in at least 2% of a month's observations."""
    return topics.find_frequent_topics(_log(spark, data_dir)).withColumnRenamed(
        "topic_count", "approx_count"
    )


def approx_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct repositories, owners and active repositories by week and category, with subtotals."""
    return estimates.estimate_active_repos(stage_observations(_log(spark, data_dir)))


def approx_growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate star growth quantiles per week and category."""
    return estimates.compute_growth_quantiles(_lazy_model(spark, data_dir).signals)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repository ids linked by shared names."""
    return kinship.identity_clusters(_log(spark, data_dir))


def owner_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners linked by repository transfers."""
    return kinship.group_owners_by_transfers(_log(spark, data_dir))


def fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root and size of each repository's fork tree."""
    return kinship.fork_families(_log(spark, data_dir))


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: payload fields added or removed from week to week."""
    return payloads.detect_key_drift(_log(spark, data_dir))


def backfill_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the observation log with fields backfilled from its payloads, and return those fields."""
    backfilled_df = upkeep.backfill_fields(
        _log(spark, data_dir), f"{create_scratch_folder(spark, 'backfill')}/log"
    )
    return backfilled_df.selectExpr(
        "id AS observation_id",
        *"repo_full_name observed_date subscribers was_filled has_wiki has_discussions owner_id parent_repo_id".split(),
    )


def discovery_review_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unwatched repositories that are related to watched ones to a review table, and return it."""
    return upkeep.propose_repositories(
        Sources(spark, data_dir), f"{create_scratch_folder(spark, 'review')}/candidates"
    )


def late_correction_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reported events that ingesting the landed payloads would add, retract or revise."""
    sources = Sources(spark, data_dir)
    batch_df = get_latest_writes(
        validate_payloads(sources.landed, normalize_watchlist(sources.watchlist))
    )
    return tuning.compute_correction_impact(
        sources.observations, batch_df, compile_rules(sources.rules), settings
    )


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    without_kind: str = "heading",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return releases that would be reclassified if all rules of one kind were removed."""
    model = _lazy_model(spark, data_dir)
    candidate_rules = compile_rules(
        model.rule_table.filter(~F.col("marker_kind").eqNullSafe(without_kind))
    )
    return tuning.rule_change_impact(
        model.new_releases, model.rules, candidate_rules, settings
    )


def digest_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the size of each weekly digest at every threshold."""
    return tuning.sweep_thresholds(
        ChangeModel(
            Sources(spark, data_dir), settings, stored=["turning_points"]
        ).events
    )


def marker_rule_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each rule matches, is the only match, and agrees with reviewer verdicts."""
    model = _lazy_model(spark, data_dir)
    return tuning.compute_rule_metrics(
        model.releases, model.rule_table, model.sources.reviews
    )

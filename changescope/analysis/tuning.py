"""What-if analysis of how rule, threshold or data changes would affect reported events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import date_literal
from changescope.operators.keyed import diff_by_key, union_all, upsert
from changescope.operators.rules import Rule
from changescope.operators.sieve import (
    apply_bloom_filter,
    bloom_filter_join,
    split_by_bloom_filter,
)
from changescope.plans.daily import build_daily_facts, turning_points
from changescope.plans.events import EVENT_KEY, change_events, score_events
from changescope.plans.ingest import LOG_KEY, get_max_id
from changescope.plans.model import STAGED_COLUMNS
from changescope.plans.releases import (
    classify_releases,
    release_events,
    get_latest_release_verdicts,
)
from changescope.plans.staging import split_dedup_candidates, stage_observations
from changescope.session import run_concurrently
from changescope.settings import DEFAULTS, Settings
from changescope.sources.inputs import last_observed_day
from changescope.sources.scratch import materialize
from changescope.vocabulary import MATERIALITY_LEVELS, REPO_ID_COL


def rule_change_impact(
    new_releases: DataFrame,
    rules: Sequence[Rule],
    trial_rules: Sequence[Rule],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the releases that ``trial_rules`` would reclassify, flagging those that would drop out of the digest."""
    releases = materialize(new_releases, "releases")

    def classify_and_score(
        rule_set: Sequence[Rule], prefix: str, *columns: str
    ) -> DataFrame:
        return score_events(classify_releases(releases, rule_set), settings).selectExpr(
            REPO_ID_COL,
            "detected_at",
            *columns,
            f"change_type AS {prefix}_change_type",
            f"materiality_score AS {prefix}_score",
        )

    return (
        classify_and_score(rules, "old", "repo_full_name", "after_value AS release_tag")
        .join(classify_and_score(trial_rules, "new"), [REPO_ID_COL, "detected_at"])
        .filter("old_change_type != new_change_type")
        .selectExpr(
            "* EXCEPT (old_score, new_score)",
            "old_score",
            "new_score",
            f"old_score >= {settings.min_score} AND new_score < {settings.min_score} AS leaves_digest",
        )
    )


def sweep_thresholds(events: DataFrame) -> DataFrame:
    """Count events, digest entries and repositories per week at each materiality threshold."""
    thresholds = range(1, len(MATERIALITY_LEVELS) + 1)
    repo_counts = events.groupBy("detected_week", REPO_ID_COL).agg(
        *(
            F.expr(f"count_if(materiality_score >= {score}) AS events_{score}")
            for score in thresholds
        ),
        *(
            F.expr(
                f"size(collect_set(change_type) FILTER (WHERE materiality_score >= {score})) AS lines_{score}"
            )
            for score in thresholds
        ),
    )
    stack_args = ", ".join(
        f"{n}, sum(events_{n}), sum(lines_{n}), count_if(events_{n} > 0)"
        for n in thresholds
    )
    return repo_counts.groupBy("detected_week").agg(
        F.expr(
            f"stack({len(thresholds)}, {stack_args}) AS (min_score, event_count, entry_count, repos)"
        )
    )


def compute_rule_metrics(
    releases: DataFrame, rule_table: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each rule's match count, sole-match count and precision against manual reviews."""
    matches = (
        releases.selectExpr(
            "repo_full_name",
            "after_value AS release_tag",
            "markers_matched",
            "explode(matched_markers) AS marker_id",
        )
        .groupBy("repo_full_name", "release_tag", "marker_id")
        .agg(
            F.expr("count(*) AS matched"),
            F.expr("count_if(markers_matched = 1) AS alone"),
        )
    )
    totals = (
        matches.join(
            get_latest_release_verdicts(reviews),
            ["repo_full_name", "release_tag"],
            "left",
        )
        .groupBy("marker_id")
        .agg(
            F.expr("sum(matched) AS releases_matched"),
            F.expr("sum(alone) AS sole_matches"),
            F.expr("sum(matched) FILTER (WHERE is_breaking IS NOT NULL) AS reviewed"),
            F.expr("sum(matched) FILTER (WHERE is_breaking) AS confirmed"),
        )
    )
    return (
        rule_table.select("marker_id", "marker_kind")
        .join(totals, "marker_id", "left")
        .fillna(0)
        .selectExpr("*", "try_divide(confirmed, reviewed) AS confirmed_share")
    )


def compute_correction_impact(
    log: DataFrame,
    batch: DataFrame,
    rules: Sequence[Rule],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the events that upserting ``batch`` (one row per name and day) into the log would add, retract or revise.

    Events depend only on their own repository's rows, so only repositories that gain or lose a row are recomputed.
    """
    # These ids are never written to the log, so gaps are acceptable. This avoids shuffling the batch's release notes.
    batch = materialize(
        batch.withColumn("id", F.monotonically_increasing_id() + get_max_id(log) + 1),
        "batch",
    )
    staged_batch = materialize(
        stage_observations(batch).selectExpr(*STAGED_COLUMNS), "arrivals"
    )
    staged_log = (
        stage_observations(log).selectExpr(*STAGED_COLUMNS).dropna(subset=REPO_ID_COL)
    )
    staged_log = materialize(staged_log, "staged", compression="zstd")
    replaced_rows = bloom_filter_join(staged_log, batch, LOG_KEY, "left_semi")
    affected_repos = materialize(
        staged_batch.select(REPO_ID_COL)
        .union(replaced_rows.select(REPO_ID_COL))
        .distinct(),
        "affected",
    )
    # Bloom filter false positives produce the same events on both sides of the diff, so no exact join is needed.
    old_rows = apply_bloom_filter(staged_log, affected_repos, [REPO_ID_COL])
    upsert_candidates, unchanged_rows = split_by_bloom_filter(
        old_rows, staged_batch, LOG_KEY
    )
    new_rows = unchanged_rows.unionByName(
        materialize(upsert(upsert_candidates, staged_batch, LOG_KEY), "merged")
    )
    last_day = last_observed_day(log)

    def build_events(staged: DataFrame, source_log: DataFrame) -> DataFrame:
        change_points = materialize(
            turning_points(
                build_daily_facts(
                    split_dedup_candidates(staged).days, last_day, settings
                )
            ),
            "turning_points",
        )
        return change_events(
            change_points, release_events(change_points, source_log, rules), settings
        ).selectExpr(
            *EVENT_KEY, "before_value", "after_value", "materiality_score AS score"
        )

    old_events, new_events = run_concurrently(
        log.sparkSession,
        lambda: build_events(old_rows, log),
        lambda: build_events(new_rows, union_all([log, batch])),
    )
    return (
        diff_by_key(old_events, new_events, EVENT_KEY)
        .filter("action != 'kept'")
        .withColumn("reported_through", date_literal(last_day))
        .selectExpr(
            *EVENT_KEY,
            "CASE action WHEN 'inserted' THEN 'added' WHEN 'deleted' THEN 'retracted' ELSE 'revised' END AS impact",
            "(detected_at <= reported_through) IS TRUE AS is_backdated",
            *(
                f"{side}.{column} AS {side}_{column}"
                for column in ("before_value", "after_value", "score")
                for side in ("old", "new")
            ),
        )
    )

"""Tests for history, events, signals and gaps. Each repository in the shared observation log covers one scenario."""

import json
from decimal import Decimal

import pytest

from changescope.plans import staging
from tests.builders import at, day, log, model, of, run, make_observation, values


def make_release_observations(repo_id, *tags):
    return [
        make_observation(repo_id, day_num, latest_release_tag=tag)
        for day_num, tag in enumerate(tags, start=1)
    ]


@pytest.fixture(scope="module")
def warehouse(spark):
    observations = [
        *(
            make_observation(1, day_num, license_spdx="MIT", stars=day_num)
            for day_num in (1, 2)
        ),
        make_observation(
            1, 5, license_spdx="BSD", default_branch="trunk", priority="low"
        ),
        make_observation(
            1, 6, license_spdx="MIT", default_branch="trunk", priority="low"
        ),
        *(
            make_observation(2, day_num, is_archived=flag)
            for day_num, flag in enumerate([False, True, False, None], start=1)
        ),
        make_observation(
            3, 1, is_archived=True, latest_release_tag="v1.0.0", repo_pushed_at=at(-400)
        ),
        make_observation(
            3, 2, is_archived=True, latest_release_tag="v1.0.0", repo_pushed_at=at(-400)
        ),
        make_observation(4, 1, "old/name"),
        make_observation(4, 2, "new/name"),
        make_observation(4, 3, "new/name", repo_full_name="new/name"),
        *(
            make_observation(5, day_num, topics=topics)
            for day_num, topics in enumerate(
                [None, [], ["a", "b"], ["b", "a"]], start=1
            )
        ),
        make_observation(5, 5, topics=["a", "b"], primary_language="Go"),
        *make_release_observations(
            6,
            "v1.2.3",
            "1.2.4",
            "v1.3.0",
            "v2.0.0",
            "v1.9.9",
            "cli-v2.0.0",
            "cli-v2.1.0",
            "2026.8.3",
            "2026.8.4",
        ),
        *make_release_observations(
            7,
            None,
            "v1.0.0",
            "v1.0.1",
            "v1.0.0",
            "v1.0.1",
            None,
            "v1.0.1",
            "v1.0.99999999999",
        ),
        make_observation(8, 1, latest_release_tag="v1.0.0"),
        make_observation(
            8,
            2,
            latest_release_tag="v1.0.1",
            latest_release_body="Fixes\n- Export is No Longer Available.\nMore",
        ),
        *(
            make_observation(
                9,
                day_num,
                priority="high",
                latest_release_tag=f"v1.0.{day_num}",
                is_archived=day_num > 1,
            )
            for day_num in (1, 2)
        ),
        *(
            make_observation(
                10,
                day_num,
                latest_release_tag=f"v1.{day_num}.0",
                repo_pushed_at=at(-362, 23.9),
            )
            for day_num in (1, 2, 3)
        ),
        *(
            make_observation(11, day_num, repo_pushed_at=at(-178))
            for day_num in (1, 2, 3)
        ),
        make_observation(12, 1, repo_pushed_at=at(-178)),
        make_observation(12, 2),
        make_observation(12, 3, repo_pushed_at=at(-178)),
        *(
            make_observation(13, day_num, stars=day_num + 99 * (day_num > 100))
            for day_num in range(1, 104)
        ),
        *(
            make_observation(14, day_num, stars=day_num)
            for day_num in (*range(1, 93), 102)
        ),
        make_observation(15, 1, stars=100),
        make_observation(15, 2, stars=9_000),
    ]
    return model(spark, observations)


def get_event_days_and_types(warehouse, repo_id):
    """Return the day numbers and change types of a repository's events."""
    events = values(of(warehouse.events, repo_id), "detected_at", "change_type")
    return [(detected_at - day(0)).days for detected_at, _ in events], [
        change_type for _, change_type in events
    ]


def test_state_persists_across_missing_days_and_can_recur(warehouse):
    assert values(
        of(warehouse.history, 1),
        "valid_from",
        "valid_to",
        "days_observed_in_state",
        "license_spdx",
    ) == [
        (day(1), day(4), 2, "MIT"),
        (day(5), day(5), 1, "BSD"),
        (day(6), None, 1, "MIT"),
    ]


def test_each_changed_attribute_emits_event_with_updated_labels(warehouse):
    changes_df = of(warehouse.events, 1).filter(f"detected_at = '{day(5)}'")
    assert values(
        changes_df,
        "change_type",
        "base_materiality",
        "before_value",
        "after_value",
        "priority",
    ) == [
        ("default_branch_changed", "medium", None, "trunk", "low"),
        ("license_changed", "critical", "MIT", "BSD", "low"),
        ("tracking_priority_changed", "low", "normal", "low", "low"),
    ]
    evidence = json.loads(
        values(changes_df.filter("before_value IS NULL"), "evidence")[0]
    )
    assert evidence == {
        "attribute": "default_branch",
        "before": None,
        "after": "trunk",
        "detected_at": str(day(5)),
    }


def test_distinguishes_archived_from_unarchived(warehouse):
    assert get_event_days_and_types(warehouse, 2) == (
        [2, 3, 4],
        ["archived", "unarchived", "unarchived"],
    )


def test_initial_state_emits_no_events(warehouse):
    assert get_event_days_and_types(warehouse, 3) == ([], [])


def test_rename_keeps_repo_identity_and_uses_min_name_in_period(warehouse):
    assert values(
        of(warehouse.events, 4),
        "change_type",
        "before_value",
        "after_value",
        "repo_full_name",
    ) == [("renamed_or_transferred", "old/name", "new/name", "new/name")]


def test_topic_order_is_ignored_and_language_change_emits_no_event(warehouse):
    assert values(of(warehouse.history, 5), "valid_from") == [day(1), day(3), day(5)]
    assert get_event_days_and_types(warehouse, 5) == ([3], ["topics_changed"])


def test_releases_are_classified_within_same_tag_prefix(warehouse):
    bumps = ["patch", "minor", "major", None, None, "minor", None, None]
    assert get_event_days_and_types(warehouse, 6)[1] == [
        f"{bump}_release" if bump else "release_unclassified" for bump in bumps
    ]


def test_classifies_initial_recurring_and_overflowing_version_tags(warehouse):
    unclassified = "release_unclassified"
    patch = "patch_release"
    assert get_event_days_and_types(warehouse, 7) == (
        [2, 3, 4, 5, 7, 8],
        [unclassified, patch, unclassified, patch, *[unclassified] * 2],
    )
    assert len(set(values(of(warehouse.events, 7), "change_key"))) == 6


def test_breaking_change_rule_overrides_version_bump(warehouse):
    [(change_type, materiality, evidence)] = values(
        of(warehouse.events, 8), "change_type", "materiality", "evidence"
    )
    assert (change_type, materiality) == ("breaking_release", "high")
    assert json.loads(evidence) == {
        "previous_tag": "v1.0.0",
        "new_tag": "v1.0.1",
        "published_at": None,
        "breaking_markers": "gone",
        "matched_text": "- Export is No Longer Available.",
        "detected_at": str(day(2)),
    }


def test_high_priority_raises_materiality_one_level_capped_at_critical(warehouse):
    assert values(of(warehouse.events, 9), "change_type", "materiality_score") == [
        ("archived", 4),
        ("patch_release", 2),
    ]


def test_year_without_push_lowers_materiality_one_level(warehouse):
    scored_rows = values(
        of(warehouse.events, 10),
        "days_since_push",
        "abandonment_adjustment",
        "materiality",
    )
    assert scored_rows == [(364, 0, "medium"), (365, -1, "low")]


def test_went_stale_is_emitted_once_and_requires_known_previous_state(warehouse):
    assert get_event_days_and_types(warehouse, 11) == ([2], ["went_stale"])
    assert get_event_days_and_types(warehouse, 12) == ([], [])


def test_sustained_spike_emits_one_event_with_growth_rates(warehouse):
    [(detected_at, before, after, evidence)] = values(
        of(warehouse.events, 13),
        "detected_at",
        "before_value",
        "after_value",
        "evidence",
    )
    assert (detected_at, before, after) == (day(101), "2.100", "15.143")
    assert json.loads(evidence)["multiple"] == 7.21


def test_spike_flag_is_null_after_long_gap(warehouse):
    last_day_df = of(warehouse.signals, 14).filter("days_of_history = 93")
    assert values(
        last_day_df, "stars_per_day_recent", "stars_per_day_baseline", "is_star_spike"
    ) == [(None, Decimal(1), None)]


def test_insufficient_history_sets_caveat_and_does_not_flag_spike(warehouse):
    second_day_df = of(warehouse.signals, 15).filter("days_of_history = 2")
    assert values(
        second_day_df,
        "stars_delta_day",
        "stars_per_day_recent",
        "is_star_spike",
        "velocity_caveat",
    ) == [(8_900, None, False, "insufficient history: 2 of 7 days")]


def test_uses_thresholds_from_settings(spark):
    observations = [
        make_observation(
            1, day_num, stars=day_num + 50 * (day_num > 6), repo_pushed_at=at(0)
        )
        for day_num in range(1, 8)
    ]
    events_df = model(
        spark,
        observations,
        recent_days=1,
        baseline_days=5,
        spike_multiple=2.5,
        stale_after_days=3,
    ).events
    assert values(events_df, "detected_at", "change_type") == [
        (day(3), "went_stale"),
        (day(7), "star_spike"),
    ]
    assert (
        json.loads(
            values(events_df.filter("change_type = 'went_stale'"), "evidence")[0]
        )["threshold_days"]
        == 3
    )


def test_gaps_extend_to_last_log_date_with_reasons_derived_from_runs(spark):
    runs = [
        run(3),
        run(3, rate_limit_hit=True, repos_skipped=1),
        run(4, repos_failed=1, finished_at=None),
    ]
    runs += [run(5, finished_at=None), run(6, started_at=at(6, 23.9))]
    gaps_df = model(
        spark,
        [make_observation(1, 1), make_observation(2, 5), make_observation(None, 6)],
        runs,
    ).explained_gaps
    assert values(gaps_df, "github_repo_id", "missing_date", "gap_reason") == [
        (1, day(2), "collector_did_not_run"),
        (1, day(3), "rate_limit_reached"),
        (1, day(4), "repo_skipped_or_failed"),
        (1, day(5), "run_died_mid_flight"),
        (1, day(6), "unexplained"),
        (2, day(6), "unexplained"),
    ]


def test_duplicate_and_null_repo_ids_are_quarantined_with_reason(spark, as_if_large):
    observations = [
        make_observation(1, 1, repo_full_name="a/z"),
        make_observation(1, 1, repo_full_name="B/a"),
        make_observation(None, 1),
        make_observation(1, 2),
    ]
    staged_df = staging.stage_observations(log(spark, observations))
    assert values(staging.repo_days(staged_df), "observation_id") == [2, 4]
    quarantined_df = staging.set_aside_observations(
        staging.with_dedup_status(staged_df)
    )
    assert values(
        quarantined_df, "observation_id", "reason", "chosen_observation_id"
    ) == [
        (1, "shared_repo_id", 2),
        (3, "missing_repo_id", None),
    ]

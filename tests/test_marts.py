"""Test the marts and the documents generated from them against a shared three-week observation log."""

import json
from datetime import date
from decimal import Decimal

import pytest
from changescope.plans import dashboard, marts
from changescope.sources.schemas import MARTS
from tests.builders import at, day, model, of, make_observation, table, values

FIRST_WEEK_DIGEST = """\
# Digest · 2026-W02

Week of 2026-01-05 to 2026-01-11.

> **Coverage gap.** 14 observation(s) missing across 3 repo(s) on 5 day(s). \
Changes in those repos on those days may not appear here.

## Critical

**org/repo1** — 2 licence changeds{br}
<sub>orchestration · normal priority · detected 2026-01-07</sub>

## High

**org/repo3** — breaking release → `v2`{br}
> Export no longer works.{br}
<sub>matched: `gone`</sub>{br}
<sub>None · None priority · detected 2026-01-06</sub>

## Medium

**org/repo1** — went stale{br}
<sub>180 days since last push (threshold 180)</sub>{br}
<sub>orchestration · normal priority · detected 2026-01-06</sub>

**org/repo2** — default branch changed `main` → ``{br}
<sub>mcp-servers · normal priority · detected 2026-01-06</sub>

**org/repo2** — minor release `v1.0.0` → `v1.1.0`{br}
<sub>published 2026-01-06</sub>{br}
<sub>mcp-servers · normal priority · detected 2026-01-06</sub>

---

<sub>3 repos watched · 7 observations over 3 day(s) · 5 change(s) above threshold · \
ranked by materiality, adjusted for repo priority and staleness</sub>
""".format(br="  ")


@pytest.fixture(scope="module")
def warehouse(spark):
    repo2_fields = {
        "category": "mcp-servers",
        "latest_release_published_at": at(2, 0.5),
    }
    repo3_fields = {"category": None, "priority": None, "is_archived": True}
    observations = [
        make_observation(1, 1, stars=10, repo_pushed_at=at(-178)),
        make_observation(1, 2, stars=12, repo_pushed_at=at(-178), license_spdx="MIT"),
        make_observation(1, 3, stars=None, repo_pushed_at=at(-178), description="new"),
        make_observation(1, 29, stars=20, description="new", is_archived=True),
        make_observation(
            2,
            1,
            stars=5,
            latest_release_tag="v1.0.0",
            default_branch="main",
            **repo2_fields,
        ),
        make_observation(
            2,
            2,
            stars=4,
            latest_release_tag="v1.1.0",
            default_branch="",
            **repo2_fields,
        ),
        make_observation(3, 1, "moved/repo3", **repo3_fields),
        make_observation(
            3,
            2,
            "moved/repo3",
            latest_release_tag="v2",
            latest_release_body="## * Export no longer works. \r\n",
            **repo3_fields,
        ),
    ]
    return model(spark, observations)


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_marts_match_declared_schemas(warehouse, mart):
    assert warehouse[mart.name].dtypes == list(mart.types.items())


def test_event_group_preserves_null_endpoints_and_intermediate_values(warehouse):
    license_changes_df = warehouse.event_groups.filter(
        "change_type = 'license_changed'"
    )
    [(*summary, evidence)] = values(
        license_changes_df,
        "event_count",
        "before_value",
        "after_value",
        "all_after_values",
        "evidence",
    )
    assert summary == [2, None, None, "MIT"]
    assert json.loads(evidence) == {
        "attribute": "license_spdx",
        "before": "MIT",
        "after": None,
        "detected_at": str(day(3)),
        "event_count": 2,
        "first_before": None,
        "last_after": None,
        "all_after_values": "MIT",
    }


def test_lower_threshold_includes_low_materiality_events(warehouse):
    assert "description_changed" not in values(warehouse.digest, "change_type")
    assert "description_changed" in values(
        marts.aggregate_weekly_events(warehouse.events, 1), "change_type"
    )


def test_dimension_flags_changes_that_predate_tracking(warehouse):
    flags = ("is_renamed_from_config", "was_archived_before_tracking", "is_stale")
    totals = ("material_change_events", "missing_observation_days")
    assert values(warehouse.dimension, "github_repo_id", *flags, *totals) == [
        (1, False, False, False, 3, 25),
        (2, False, False, False, 0, 27),
        (3, True, True, False, 1, 27),
    ]


def test_pulse_fills_missing_categories_and_skips_unobserved_weeks(warehouse):
    measures = (
        "repos_observed",
        "stars_gained",
        "repos_stale",
        "avg_days_since_push",
        "change_events",
    )
    assert values(
        warehouse.pulse, "pulse_week", "category", *measures, "missing_observations"
    ) == [
        (day(1), None, 0, 0, 0, None, 0, 0),
        (day(1), "mcp-servers", 1, -1, 0, None, 2, 5),
        (day(1), "orchestration", 1, 2, 1, Decimal(180), 4, 4),
        (day(29), None, 0, 0, 0, None, 0, 0),
        (day(29), "mcp-servers", 0, 0, 0, None, 0, 1),
        (day(29), "orchestration", 1, 0, 0, None, 1, 0),
    ]


def test_month_end_value_uses_last_row_even_if_null(warehouse):
    assert values(
        of(warehouse.timeline, 1),
        "timeline_month",
        "stars_at_month_end",
        "change_types",
    ) == [
        (date(2026, 1, 1), None, "description_changed,license_changed,went_stale"),
        (date(2026, 2, 1), 20, "archived"),
    ]


def test_top_gainers_use_only_latest_month(warehouse):
    assert values(
        dashboard.top_gainers(warehouse.timeline), "display_position", "github_repo_id"
    ) == [(1, 1)]

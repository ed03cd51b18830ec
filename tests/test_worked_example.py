"""Compare each report with hand-computed results for three synthetic repositories observed around New Year.

Repository 1 releases two components, has no license for a day and has no observations over a weekend. Repository 2, an
uncategorized fork of 1, is transferred, is archived and goes stale on 1 January, and has no later observations.
Repository 3, a fork of 2, is first observed later, under the name that 2 was renamed to.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from changescope import queries
from changescope.sources import schemas
from changescope.sources.inputs import table_path
from tests.builders import (
    at,
    day,
    make_landed_payload,
    run,
    make_observation,
    sources,
    table,
    values,
)

WED, THU, FRI, SAT, SUN, MON, TUE = map(day, range(-4, 3))
WEEK_1 = date(2025, 12, 29)
WEEK_2 = MON
DECEMBER = date(2025, 12, 1)
JANUARY = THU
ORCHESTRATION = "orchestration"
MCP = "mcp-servers"


def first(
    day_offset,
    stars,
    tag,
    topics,
    pushed_day_offset,
    notes=None,
    published=None,
    licence="MIT",
):
    release = {
        "latest_release_tag": tag,
        "latest_release_body": notes,
        "latest_release_published_at": published,
    }
    return make_observation(
        1,
        day_offset,
        stars=stars,
        topics=topics,
        repo_pushed_at=at(pushed_day_offset),
        license_spdx=licence,
        **release
    )


def make_repo2_observation(day_offset, api_name, **columns):
    return make_observation(
        2,
        day_offset,
        api_name,
        {"parent": {"id": 1}},
        stars=5,
        category=None,
        repo_pushed_at=at(-183),
        **columns
    )


def third(day_offset, stars, pushed_day_offset, **payload):
    columns = {
        "repo_full_name": "new/repo2",
        "category": MCP,
        "is_archived": True,
        "repo_pushed_at": at(pushed_day_offset),
    }
    return make_observation(
        3,
        day_offset,
        "third/moved",
        {"parent": {"id": 2}, **payload},
        stars=stars,
        **columns
    )


OBSERVATIONS = [
    first(-4, 10, "core-v1.0.0", ["x"], -4),
    first(-3, 12, "ui-v3.0.0", ["x", "y"], -4, published=at(-3, 0), licence=None),
    first(
        -2, 15, "core-v1.0.1", ["y", "x"], -2, "# Easy migration", published=at(-4, 0)
    ),
    first(1, 14, "core-v1.0.1", ["y"], -2, "it no longer works"),
    first(2, None, "ui-v2.9.0", ["y"], -2, "feat!: it no longer works"),
    make_repo2_observation(-4, "org/repo2"),
    make_repo2_observation(-3, "New/repo2", is_archived=True),
    third(1, 1, -400, has_wiki=None),
    third(2, 4, 2),
    make_observation(None, 2, repo_full_name="org/lost"),
]
RUNS = [
    run(-4, repos_succeeded=2),
    run(-3, repos_succeeded=3),
    run(-2, repos_failed=1),
    run(0, repos_succeeded=0, rate_limit_hit=True),
    run(2),
]
REVIEWS = [
    (1, "org/repo1", "ui-v2.9.0", True, at(2)),
    (2, "org/repo1", "ui-v2.9.0", None, at(3)),
    (3, "org/repo1", "core-v1.0.1", True, at(2)),
    (4, "org/repo1", "core-v1.0.1", False, at(2)),
]
LANDED_PAYLOADS = [make_landed_payload(1, 2, -3, {"full_name": "Other/repo2"})]

# Columns to compare per report. Unlisted reports are compared on all columns.
COLUMNS = {
    "change_feed": "display_position detected_at github_repo_id change_type materiality_score before_value after_value",
    "timeline_feed": "display_position timeline_month github_repo_id stars_at_month_end stars_gained_in_month releases",
}
EXPECTED = {
    "dashboard_headline": [(3, 5, 10, 6, 1, 2)],
    "pulse_series": [
        (WEEK_1, MCP, 0, 0, 1),
        (WEEK_1, ORCHESTRATION, 3, 5, 2),
        (WEEK_1, None, 0, 0, 3),
        (WEEK_2, MCP, 0, 3, 4),
        (WEEK_2, ORCHESTRATION, 1, -1, 5),
        (WEEK_2, None, 0, 0, 6),
    ],
    "latest_pulse": [
        (1, WEEK_2, ORCHESTRATION, 1, -1, 1, 1, 0, 0, 0, 3.5, 1, 0),
        (2, WEEK_2, MCP, 1, 3, 0, 0, 0, 0, 1, 200.5, 0, 0),
        (3, WEEK_2, None, 0, 0, 0, 0, 0, 0, 0, None, 0, 0),
    ],
    "collection_health": [(WEEK_1, 2, 1), (WEEK_2, 0, 0)],
    "change_feed": [
        (1, TUE, 1, "breaking_release", 3, "core-v1.0.1", "ui-v2.9.0"),
        (2, MON, 1, "topics_changed", 1, "x,y", "y"),
        (3, FRI, 1, "license_changed", 4, None, "MIT"),
        (4, FRI, 1, "breaking_release", 3, "ui-v3.0.0", "core-v1.0.1"),
        (5, THU, 1, "license_changed", 4, "MIT", None),
        (6, THU, 2, "archived", 4, "false", "true"),
        (7, THU, 2, "renamed_or_transferred", 4, "org/repo2", "New/repo2"),
        (8, THU, 1, "release_unclassified", 2, "core-v1.0.0", "ui-v3.0.0"),
        (9, THU, 2, "went_stale", 2, "active", "stale"),
        (10, THU, 1, "topics_changed", 1, "x", "x,y"),
    ],
    "change_mix": [
        ("breaking_release", "high", 2, 1),
        ("license_changed", "critical", 2, 2),
        ("topics_changed", "low", 2, 3),
        ("archived", "critical", 1, 4),
        ("release_unclassified", "medium", 1, 5),
        ("renamed_or_transferred", "critical", 1, 6),
        ("went_stale", "medium", 1, 7),
    ],
    "timeline_feed": [
        (1, JANUARY, 1, None, 4, 3),
        (2, JANUARY, 2, 5, 0, 0),
        (3, JANUARY, 3, 4, 3, 0),
        (4, DECEMBER, 1, 10, 0, 0),
        (5, DECEMBER, 2, 5, 0, 0),
    ],
    "component_releases": [
        (1, THU, "ui-v3.0.0", "ui-", None, "first"),
        (1, FRI, "core-v1.0.1", "core-", "core-v1.0.0", "patch"),
        (1, TUE, "ui-v2.9.0", "ui-", "ui-v3.0.0", "rollback"),
    ],
    "gap_summary": [
        ("week", WEEK_1, None, None, 5, 2, 3),
        ("week", WEEK_2, None, None, 2, 1, 2),
        ("week_category", WEEK_1, ORCHESTRATION, None, 2, 1, 2),
        ("week_category", WEEK_1, None, None, 3, 1, 3),
        ("week_category", WEEK_2, None, None, 2, 1, 2),
        ("repo", None, None, 1, 2, 1, 2),
        ("repo", None, None, 2, 5, 1, 5),
        ("repo_month", JANUARY, None, 1, 2, 1, 2),
        ("repo_month", JANUARY, None, 2, 5, 1, 5),
    ],
    "digest_index": [(2026, 1, 6), (2026, 2, 1)],
    "digest_threshold_sweep": [
        *[
            (WEEK_1, 1, 8, 7, 2),
            (WEEK_1, 2, 7, 6, 2),
            (WEEK_1, 3, 5, 4, 2),
            (WEEK_1, 4, 4, 3, 2),
        ],
        *[
            (WEEK_2, 1, 2, 2, 1),
            (WEEK_2, 2, 1, 1, 1),
            (WEEK_2, 3, 1, 1, 1),
            (WEEK_2, 4, 0, 0, 0),
        ],
    ],
    "license_moves": [
        (ORCHESTRATION, "MIT", None, 1, 1, THU, THU, 1),
        (ORCHESTRATION, None, "MIT", 1, 1, FRI, FRI, 0),
    ],
    "release_note_edits": [(1, MON, "core-v1.0.1", 16, 18, "moving", "gone", False)],
    "outage_spans": [
        (1, SAT, SUN, 2, "collector_did_not_run", False, 1),
        (2, FRI, TUE, 5, "collector_did_not_run", True, 0),
    ],
    "run_log_reconciliation": [
        (WED, 2, 1, 2, 2, "consistent"),
        (THU, 2, 1, 3, 3, "rows_missing"),
        (FRI, 1, 1, 1, 1, "consistent"),
        (SAT, 0, 0, 0, 0, "no_run"),
        (SUN, 0, 1, 0, 0, "consistent"),
        (MON, 2, 0, 0, 0, "rows_unclaimed"),
        (TUE, 3, 1, 1, 1, "rows_unclaimed"),
    ],
    "quiet_after_transfer": [(2, THU, "org", "New", 0, THU, THU, True)],
    "preexisting_conditions": [
        (3, "archived", "new/repo2", MON, True, 4),
        (3, "moved", "new/repo2", MON, True, 4),
        (3, "stale", "new/repo2", MON, False, 4),
    ],
    "owner_rollup": [
        ("org", DECEMBER, 2, 2, 0, None, 0, 0, 1),
        ("org", JANUARY, 2, 5, 4, 1.0, 10, 6, 1),
        ("new", JANUARY, 1, 2, 3, 3.0, 0, 0, 3),
    ],
    "release_cadence": [
        (1, 3, 2, TUE, 2.5, 4, 2, False),
        (2, 0, 0, None, None, None, 0, False),
        (3, 0, 0, None, None, None, 1, True),
    ],
    "detection_delay": [
        (WEEK_1, 2, 0, 1, 6.0, 54.0, 54.0),
        (WEEK_2, 1, 1, 0, None, None, None),
    ],
    "topic_trends": [
        *[(WEEK_1, "x", 1, 0, 0, 5), (WEEK_1, "y", 1, 1, 0, 5)],
        *[(WEEK_2, "x", 0, 0, 1, 0), (WEEK_2, "y", 1, 0, 0, -1)],
    ],
    "approx_top_topics": [
        (DECEMBER, "x", 2, 1),
        (JANUARY, "x", 8, 2),
        (JANUARY, "y", 8, 4),
    ],
    "payload_key_drift": [
        *[
            (week, key, n, n, 0, None)
            for week, n in ((WEEK_1, 5), (WEEK_2, 4))
            for key in ("id", "full_name")
        ],
        *[(WEEK_1, "parent", 5, 2, 0, None), (WEEK_1, "has_wiki", 5, 0, 0, None)],
        *[(WEEK_2, "parent", 4, 2, 0, None), (WEEK_2, "has_wiki", 4, 1, 1, "appeared")],
    ],
    "late_correction_impact": [
        (2, THU, "archived", "retracted", True, "false", None, "true", None, 4, None),
        (
            2,
            THU,
            "went_stale",
            "retracted",
            True,
            "active",
            None,
            "stale",
            None,
            2,
            None,
        ),
        (
            2,
            THU,
            "renamed_or_transferred",
            "revised",
            True,
            "org/repo2",
            "org/repo2",
            "New/repo2",
            "Other/repo2",
            4,
            4,
        ),
        (
            2,
            THU,
            "tracking_category_changed",
            "added",
            True,
            None,
            None,
            None,
            ORCHESTRATION,
            None,
            1,
        ),
    ],
    "rule_change_impact": [
        (
            1,
            FRI,
            "org/repo1",
            "core-v1.0.1",
            "breaking_release",
            "release_unclassified",
            3,
            2,
            False,
        )
    ],
    "marker_rule_yield": [
        ("bang", "conventional_commit", 1, 0, 1, 1, 1.0),
        ("gone", "prose", 1, 0, 1, 1, 1.0),
        ("moving", "heading", 1, 1, 1, 0, 0.0),
    ],
    "watchlist_drift": [
        ("org/repo1", "in_step", ORCHESTRATION, "normal", TUE, ORCHESTRATION, "normal"),
        ("org/repo2", "settings_changed", ORCHESTRATION, "normal", THU, None, "normal"),
        ("org/repo3", "never_observed", ORCHESTRATION, "normal", None, None, None),
        ("new/repo2", "dropped", None, None, TUE, MCP, "normal"),
        ("org/lost", "dropped", None, None, TUE, ORCHESTRATION, "normal"),
    ],
    "identity_clusters": [(1, 1, 1, 1), (2, 2, 2, 3), (3, 2, 2, 3)],
    "owner_transfer_groups": [
        (owner, "new", 3, 3) for owner in ("new", "org", "third")
    ],
    "fork_families": [(1, None, 1, 0, 3, 9), (2, 1, 1, 1, 3, 9), (3, 2, 1, 2, 3, 9)],
}
EXPECTED_WITHOUT_OBSERVATIONS = {
    "dashboard_headline": [(0, None, 0, 0, 0, 0)],
    **{
        name: []
        for name in (
            "latest_pulse",
            "change_feed",
            "digest_index",
            "component_releases",
        )
    },
}
CASES = {"example": EXPECTED, "empty": EXPECTED_WITHOUT_OBSERVATIONS}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries for all cases concurrently, since a single query on small data uses only one core."""
    reviews_df = table(spark, schemas.RELEASE_REVIEWS.ddl, REVIEWS)
    sources_by_case = {
        "example": sources(spark, OBSERVATIONS, RUNS, LANDED_PAYLOADS),
        "empty": sources(spark),
    }
    folders = {case: str(tmp_path_factory.mktemp(case)) for case in sources_by_case}
    for case, case_sources in sources_by_case.items():
        for schema in set(schemas.INPUTS) - {
            schemas.STATE_LOOKUPS,
            schemas.FETCH_OUTCOMES,
        }:
            input_df = case_sources.replace(release_reviews=reviews_df).table(schema)
            input_df.coalesce(1).write.parquet(table_path(folders[case], schema))

    def run_query(case, name):
        return values(
            queries.catalog()[name](spark, folders[case]),
            *COLUMNS.get(name, "").split()
        )

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case, name): pool.submit(run_query, case, name)
        for case in CASES
        for name in CASES[case]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case, name", [(case, name) for case in CASES for name in CASES[case]]
)
def test_report_matches_expected_rows(results, case, name):
    actual = results[case, name].result()
    expected = CASES[case][name]
    assert set(actual) == set(expected) and len(actual) == len(expected)

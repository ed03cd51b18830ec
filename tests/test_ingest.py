import hashlib
import json
import random

import pytest

from changescope.plans import ingest
from changescope.plans.watchlist import (
    EmptyWatchlistError,
    normalize_watchlist,
    skipped_entries,
)
from changescope.sources.schemas import WATCHLIST
from tests.builders import (
    at,
    day,
    make_landed_payload,
    log,
    outcome,
    make_observation,
    sources,
    table,
    values,
)


def test_watchlist_deduplication_keeps_entire_first_entry(spark):
    entries_df = table(
        spark,
        WATCHLIST.ddl,
        [
            (7, "a/b", "mcp-servers", "high", "later"),
            (2, " a/b\t\r\n"),
            (3, "A/b", "", "urgent"),
            (4, " "),
            (5, None),
        ],
    )
    assert values(normalize_watchlist(entries_df)) == [
        ("A/b", 3, "", "urgent", None, 1),
        ("a/b", 2, "unclassified", "normal", None, 2),
    ]
    skipped = values(skipped_entries(entries_df), "entry_no", "reason", "kept_entry_no")
    assert skipped == [
        (4, "nameless", None),
        (5, "nameless", None),
        (7, "duplicate", 2),
    ]


@pytest.mark.parametrize("entries", [[], [(1, " "), (2, None)]])
def test_watchlist_without_names_raises(spark, entries):
    with pytest.raises(EmptyWatchlistError):
        normalize_watchlist(table(spark, WATCHLIST.ddl, entries))


def test_invalid_payloads_are_quarantined_with_first_matching_reason(
    spark, as_if_large
):
    # Synthetic, deliberately corrupted API responses.
    landed = [
        make_landed_payload(1, 1, 1, observed_at=None, repo_json="<html>"),
        make_landed_payload(2, 1, 1, repo_full_name="org/repo1 "),
        make_landed_payload(3, 1, 1, repo_json='{"owner": {"id": 5}}'),
        make_landed_payload(4, 1, 1, repo_json='{"id": 9223372036854775808}'),
        *[make_landed_payload(5, 1, 1, release_json='{"tag_name": "v1')] * 2,
        make_landed_payload(6, 1, 1, release_json=""),
        make_landed_payload(7, 1, 1, repo_json='{"id": "12"}', release_json=" null "),
        make_landed_payload(8, 1, 1, repo_full_name=None),
    ]
    inputs = sources(spark, landed=landed)
    quarantined_df = ingest.get_quarantined_payloads(
        ingest.validate_payloads(inputs.landed, normalize_watchlist(inputs.watchlist))
    )
    assert dict(values(quarantined_df, "landing_id", "reason")) == {
        1: "missing_field",
        2: "not_watched",
        3: "bad_repo_json",
        4: "bad_repo_json",
        5: "bad_release_json",
        6: "bad_release_json",
        8: "missing_field",
    }
    assert quarantined_df.count() == 7


def test_rejects_json_that_closes_the_parser_wrapper(spark):
    # Synthetic, deliberately malformed API responses.
    suffixes = [
        '],"x":[',
        '],"closed":true} junk',
        '],"x":[1',
        ',{}],"x":[{}',
        ",{}]}",
        ",{}",
        "]}",
    ]
    inputs = sources(
        spark,
        landed=[
            make_landed_payload(i, 1, 1, repo_json='{"id":1}' + suffix)
            for i, suffix in enumerate(suffixes)
        ],
    )
    validated_df = ingest.validate_payloads(
        inputs.landed, normalize_watchlist(inputs.watchlist)
    )
    assert values(validated_df, "reason") == ["bad_repo_json"] * len(suffixes)


def test_type_mismatch_does_not_affect_other_fields(spark):
    repo_payload = {
        "stargazers_count": "many",
        "forks_count": 3,
        "license": "MIT",
        "topics": None,
        "description": " x ",
    }
    release_json = json.dumps(
        {"tag_name": "v1", "body": "naïve\r\n", "prerelease": 1, "published_at": "soon"}
    )
    landed = [
        *[
            make_landed_payload(
                1,
                1,
                1,
                repo_payload,
                release_json=release_json,
                observed_at=at(1, 23.9999),
            )
        ]
        * 2,
        make_landed_payload(
            2,
            2,
            1,
            {"license": {"spdx_id": "MIT"}, "topics": ["b", "a"]},
            release_json='{"body": ""}',
        ),
        make_landed_payload(3, 3, 1, release_json="{ }"),
    ]
    inputs = sources(spark, landed=landed)
    flattened_df = ingest.flatten_payloads(
        inputs.landed, normalize_watchlist(inputs.watchlist)
    )
    assert values(
        flattened_df,
        "landing_id",
        "observed_date",
        "stars",
        "forks",
        "license_spdx",
        "topics",
        "description",
    ) == [
        (1, day(1), None, 3, None, [], " x "),
        (2, day(1), None, None, "MIT", ["b", "a"], None),
        (3, day(1), None, None, None, [], None),
    ]
    assert values(
        flattened_df,
        "landing_id",
        "latest_release_tag",
        "latest_release_body_sha256",
        "raw_release_payload",
    ) == [
        (1, "v1", hashlib.sha256("naïve\r\n".encode()).hexdigest(), release_json),
        (2, None, None, '{"body": ""}'),
        (3, None, None, None),
    ]


def test_run_summary_counts_each_repo_once(spark):
    attempts = [
        ("a", "failed"),
        ("a", "ok"),
        ("a", "ok"),
        ("b", "skipped"),
        ("c", "skipped"),
        ("c", "not_found"),
        ("d", "odd"),
    ]
    outcomes = [
        outcome(1, repo, status, remaining=900 - i)
        for i, (repo, status) in enumerate(attempts)
    ]
    runs_df = ingest.summarize_runs(
        sources(spark, outcomes=[*outcomes, outcome(2, "a", "ok")]).outcomes
    )
    count_columns = (
        "repos_attempted",
        "repos_succeeded",
        "repos_failed",
        "repos_skipped",
    )
    assert values(
        runs_df, "run_id", *count_columns, "rate_limit_hit", "rate_limit_remaining"
    ) == [
        (1, 4, 1, 2, 1, True, 894),
        (2, 1, 1, 0, 0, False, None),
    ]


def test_verify_watchlist_assigns_verdict_per_repo(spark):
    inputs = sources(
        spark,
        watched=[f"org/repo{repo_id}" for repo_id in range(1, 5)],
        landed=[
            make_landed_payload(1, 1, 2),
            make_landed_payload(2, 1, 1, {"full_name": "old/name"}),
            make_landed_payload(3, 2, 1, {"full_name": "Org/repo2"}),
        ],
        outcomes=[
            *(outcome(1, "org/repo1", status) for status in ("not_found", "ok")),
            outcome(1, "org/repo3", "ok"),
            outcome(2, "org/repo3", "not_found", on=2),
        ],
    )
    verdicts_df = ingest.verify_watchlist(
        normalize_watchlist(inputs.watchlist), inputs.landed, inputs.outcomes
    )
    assert [row[1] for row in values(verdicts_df, "repo_full_name", "verdict")] == [
        "ok",
        "redirected",
        "not_found",
        "unverified",
    ]


def test_pending_fetches_include_only_repos_missing_from_latest_day(spark):
    attempts = [
        (1, "ok"),
        (2, "ok"),
        (3, "failed"),
        (3, "skipped"),
        (4, "skipped"),
        (5, "not_found"),
    ]
    inputs = sources(
        spark,
        [make_observation(6, 2), make_observation(7, 1)],
        watched=[f"org/repo{repo_id}" for repo_id in range(1, 8)],
        landed=[
            make_landed_payload(1, 1, 2),
            make_landed_payload(2, 2, 2, repo_json=None),
        ],
        outcomes=[
            outcome(1, "org/repo7", "not_found"),
            *(
                outcome(2, f"org/repo{repo_id}", status, on=2)
                for repo_id, status in attempts
            ),
        ],
    )
    watchlist_df = normalize_watchlist(inputs.watchlist)
    pending_df = ingest.get_pending_fetches(
        watchlist_df, inputs.outcomes, inputs.landed, inputs.observations
    )
    assert values(pending_df, "entry_no", "pending_reason") == [
        (2, "payload_lost"),
        (3, "failed"),
        (4, "skipped"),
        (7, "not_reached"),
    ]
    assert ingest.get_pending_fetches(
        watchlist_df, inputs.outcomes.limit(0), inputs.landed, inputs.observations
    ).isEmpty()


def test_merge_does_not_shuffle_unchanged_rows(spark, as_if_large, shuffled_bytes):
    rng, merged_rows = random.Random(1), []
    notes = [rng.randbytes(1000).hex() for _ in range(300)]
    existing_df = log(
        spark,
        [
            make_observation(repo_id, 1, latest_release_body=text)
            for repo_id, text in enumerate(notes)
        ],
    )
    batch_df = log(
        spark, [make_observation(0, 1, id=999, latest_release_body="corrected")]
    ).selectExpr("*", "1L AS landing_id")
    merged_df = ingest.merge_observations(existing_df, batch_df).select(
        "id", "latest_release_body"
    )
    assert (
        shuffled_bytes(lambda: merged_rows.extend(merged_df.collect()))
        < 300 * 2000 / 20
    )
    assert sorted(merged_rows) == list(enumerate(["corrected", *notes[1:]], start=1))

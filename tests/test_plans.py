"""Test the physical plan properties required to scale to a very large observation log."""

import random
import re

import pytest

from changescope import ChangeModel, Settings, Sources, Warehouse
from changescope.analysis.tuning import compute_correction_impact
from changescope.jobs.trial import build_marts
from changescope.plans import ingest, staging
from changescope.plans.watchlist import normalize_watchlist
from changescope.queries import catalog
from tests import builders

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.debug.maxToStringFields", "200")
    return Sources(session, data_dir)


@pytest.fixture(scope="module")
def stored(sources):
    return ChangeModel(sources)


@pytest.fixture
def explained(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_daily_facts_use_one_parse_two_shuffles_and_no_release_notes(
    sources, explained
):
    plan = explained(ChangeModel(sources, stored=()).daily)
    assert (
        plan.count("FileScan"),
        plan.count("from_json"),
        plan.count("Exchange"),
    ) == (1, 1, 2)
    assert "row_number(), 1, Partial" in plan
    assert "latest_release_body" not in plan and "raw_release_payload" not in plan


def test_gaps_scan_prunes_unused_columns(sources, explained):
    [scan] = re.findall(
        r"FileScan parquet \[(.*?)\]", explained(ChangeModel(sources, stored=()).gaps)
    )
    columns = set(re.findall(r"(\w+)#", scan))
    assert columns == {
        "id",
        "repo_full_name",
        "category",
        "priority",
        "observed_date",
        "raw_repo_payload",
    }


@pytest.mark.parametrize(
    "name", ["release_events", "release_note_edits", "late_correction_impact"]
)
def test_release_notes_are_bloom_filtered_before_any_shuffle(
    sources, data_dir, explained, name
):
    plan = explained(catalog()[name](sources.spark, data_dir))
    nodes = [
        (len(indent), node) for indent, node in re.findall(r"(?m)^([ :+-]*)(.+)", plan)
    ]
    scan_indices = [
        i
        for i, (_, node) in enumerate(nodes)
        if node.startswith("FileScan") and "latest_release_body#" in node
    ]
    assert scan_indices
    for i in scan_indices:
        path_to_root = [nodes[i]]
        for depth, node in reversed(nodes[:i]):
            path_to_root += [(depth, node)] * (depth < path_to_root[-1][0])
        assert "_sieve_bits" in next(
            node
            for _, node in path_to_root
            if "Exchange" in node or "_sieve_bits" in node
        )


def test_digest_threshold_does_not_duplicate_rule_evaluation(stored, explained):
    assert explained(stored.event_groups).count("RLIKE(notes") == len(stored.rules)


@pytest.mark.parametrize(
    "name",
    ["event_groups", "dimension", "digest", "pulse", "timeline", "explained_gaps"],
)
def test_marts_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    stored, explained, name
):
    plan = explained(stored[name])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Window \[.*\n.*\n.*Exchange SinglePartition", plan)


def test_codegen_methods_stay_below_jit_limit(sources, stored, explained):
    writes_df = ingest.get_latest_writes(
        ingest.validate_payloads(sources.landed, normalize_watchlist(sources.watchlist))
    )
    for df in (writes_df, ChangeModel(sources, stored=()).daily, stored.event_groups):
        assert (
            max(
                map(
                    int,
                    re.findall(r"maxMethodCodeSize:(\d+)", explained(df, "codegen")),
                )
            )
            < JIT_LIMIT_BYTES
        )


def make_long_description_observations(repo_ids, days):
    """Build observations with random 4,000-byte descriptions that compress poorly."""
    rng = random.Random(1)
    return [
        builders.make_observation(
            repo_id, day_number, description=rng.randbytes(2000).hex()
        )
        for repo_id in repo_ids
        for day_number in days
    ]


def test_deduplicating_stored_log_does_not_shuffle_unique_repo_days(
    spark, shuffled_bytes
):
    edge_cases = [
        builders.make_observation(None, 1),
        builders.make_observation(1, 1, repo_full_name="a/b"),
        *[builders.make_observation(2, 30, id=999)] * 2,
    ]
    inputs = builders.sources(
        spark, [*make_long_description_observations(range(20), range(20)), *edge_cases]
    )
    model = ChangeModel(inputs, stored=["staged"])
    assert (
        0
        < shuffled_bytes(
            lambda: model.days.write.format("noop").mode("overwrite").save()
        )
        < 400 * 4000 / 10
    )
    assert builders.values(model.days) == builders.values(
        ChangeModel(inputs, stored=()).days
    )


def test_structure_checks_do_not_rescan_release_notes(spark, data_dir, explained):
    assert "latest_release_body" not in explained(
        catalog()["structure_checks"](spark, data_dir), "formatted"
    )


def test_stored_log_coverage_avoids_window_functions(spark, explained):
    inputs = builders.sources(
        spark,
        [
            builders.make_observation(repo_id, day_number)
            for repo_id in (1, 1, 2, None)
            for day_number in (1, 2, 9)
        ],
    )
    coverage_df = ChangeModel(inputs, stored=["staged"]).coverage
    assert "Window" not in explained(coverage_df)
    assert builders.values(coverage_df) == [
        (builders.day(1), 2, 4, 2),
        (builders.day(8), 2, 2, 1),
    ]


def test_correction_impact_shuffles_repo_days_once_per_side(
    spark, as_if_large, shuffled_bytes
):
    rows = make_long_description_observations(range(200), [1])
    log_df = builders.log(
        spark,
        [
            row | {"observed_date": builders.day(day_number)}
            for day_number in range(20)
            for row in rows
        ],
    )
    batch_df = log_df.where(f"observed_date = '{builders.day(5)}'").drop("id")
    single_shuffle_bytes = shuffled_bytes(
        lambda: log_df.repartition("repo_full_name")
        .write.format("noop")
        .mode("overwrite")
        .save()
    )
    assert (
        0
        < shuffled_bytes(
            lambda: compute_correction_impact(log_df, batch_df, []).collect()
        )
        < 3.5 * single_shuffle_bytes
    )


def test_trial_sorts_only_duplicate_repo_day_observations(spark, tmp_path, monkeypatch):
    sorted_row_counts = []
    original_repo_days = staging.repo_days
    monkeypatch.setattr(
        staging,
        "repo_days",
        lambda df: sorted_row_counts.append(df.count()) or original_repo_days(df),
    )
    inputs = builders.sources(
        spark, [builders.make_observation(1, day_number) for day_number in (1, 2, 3, 3)]
    )
    build_marts(inputs, Warehouse(spark, str(tmp_path)), Settings())
    assert sorted_row_counts == [2]

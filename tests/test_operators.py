"""Test generic operators against brute-force implementations on random logs with gaps, nulls and hot keys."""

import logging
import random
from datetime import timedelta
from itertools import groupby
from math import ceil
from statistics import median

import pytest
from pyspark.sql import functions as F

from changescope.operators import (
    gaps,
    graph,
    history,
    keyed,
    ranking,
    rules,
    sieve,
    skew,
    timeseries,
)
from tests.builders import day, table, values

LOG_SCHEMA = "key int, day date, state string, counter int"
HISTORY_SPEC = history.HistorySpec("key", "day", ["state"], {"counter": "max"})
PERIOD_COLUMNS = (
    "key",
    "state_sequence",
    "valid_from",
    "valid_to",
    "last_observed_date",
    "days_observed_in_state",
    "state",
)


@pytest.fixture(scope="module")
def timelines():
    rng = random.Random(1)
    return {
        key: [
            (
                key,
                day(day_number),
                rng.choice(["a", "a", "a", "", None]),
                rng.choice([None, *range(-3, 40)]),
            )
            for day_number in range(40)
            if rng.random() < 0.1 + key / 14
        ]
        for key in range(1, 13)
    }


@pytest.fixture(scope="module")
def log(spark, timelines):
    rows = [row for rows in timelines.values() for row in rows]
    random.Random(2).shuffle(rows)
    return table(spark, LOG_SCHEMA, rows)


def test_state_history_groups_consecutive_equal_states(log, timelines):
    expected = []
    for key, rows in timelines.items():
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
        for sequence, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], None]), start=1
        ):
            valid_to = next_run and next_run[0][1] - timedelta(days=1)
            expected.append(
                (key, sequence, run[0][1], valid_to, run[-1][1], len(run), run[0][2])
            )
    assert values(history.state_history(log, HISTORY_SPEC), *PERIOD_COLUMNS) == expected


@pytest.mark.parametrize("cut", [0, 17, 40])
def test_incremental_history_matches_full_rebuild(log, cut):
    is_old = F.col("day") < day(cut)
    extended_df = history.extend_history(
        history.state_history(log.filter(is_old), HISTORY_SPEC),
        log.filter(~is_old),
        HISTORY_SPEC,
    )
    assert values(extended_df) == values(history.state_history(log, HISTORY_SPEC))


def test_state_as_of_prefers_latest_start_among_overlapping_periods(spark, as_if_large):
    periods_df = table(
        spark,
        "name string, id int, valid_from date, valid_to date",
        [
            ("x", 1, day(1), None),
            ("x", 2, day(5), day(6)),
            ("x", 3, day(5), day(5)),
            ("y", 4, day(3), day(3)),
        ],
    )
    lookups = [
        ("x", 0),
        ("x", 4),
        ("x", 5),
        ("x", 5),
        ("x", 6),
        ("x", 900),
        ("y", 4),
        ("z", 3),
        (None, 3),
        ("x", None),
    ]
    probe_rows = [
        (i, name, None if day_number is None else day(day_number))
        for i, (name, day_number) in enumerate(lookups)
    ]
    probes_df = table(spark, "probe int, name string, on date", probe_rows)
    actual = values(
        history.state_as_of(periods_df, probes_df, "name", "on", "probe", "id"),
        "probe",
        "id",
    )
    assert [period_id for _, period_id in actual] == [
        None,
        1,
        3,
        3,
        2,
        1,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("span", [1, 3, 14])
def test_growth_uses_earliest_row_in_window_as_baseline(log, timelines, span):
    expected = []
    for key, rows in timelines.items():
        for count, (_, current_date, _, counter) in enumerate(rows, start=1):
            _, start_date, _, baseline = next(
                row for row in rows if (current_date - row[1]).days <= span
            )
            is_defined = (
                count >= span
                and start_date < current_date
                and None not in (counter, baseline)
            )
            expected.append(
                (
                    key,
                    current_date,
                    counter - baseline if is_defined else None,
                    (current_date - start_date).days,
                )
            )
    deltas_df = timeseries.with_deltas(log, "key", "day", "counter")
    growth_df = timeseries.with_growth(
        deltas_df, "key", "day", "counter", {"span": span}
    )
    assert values(growth_df, "key", "day", "span_gain", "span_elapsed") == expected


def test_observed_and_missing_days_cover_full_date_range(log, timelines):
    expected = [
        (key, day(day_number))
        for key, rows in timelines.items()
        for day_number in range(46)
        if day(day_number) > rows[0][1]
        and day(day_number) not in {row[1] for row in rows}
    ]
    spans_df = gaps.get_gap_spans(
        gaps.with_following_gap(log, "key", "day", day(45)), "day"
    )
    assert (
        values(gaps.explode_missing_days(spans_df), "key", "missing_date") == expected
    )


def test_diff_by_key_is_null_safe(spark):
    old_df = table(spark, "key int, value string", [(1, None), (2, None), (3, "a")])
    new_df = table(spark, "key int, value string", [(1, None), (2, ""), (4, None)])
    actions = values(keyed.diff_by_key(old_df, new_df, ["key"]), "key", "action")
    assert actions == [(1, "kept"), (2, "updated"), (3, "deleted"), (4, "inserted")]


@pytest.fixture(scope="module")
def lopsided():
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (row_id, rng.choice(groups), rng.choice([None, *range(-5, 25)]))
        for row_id in range(600)
    ]
    return [*rows, (600, "one", 7)]


@pytest.mark.parametrize("within", [[], ["group"]])
def test_number_rows_matches_row_number_when_groups_span_partitions(
    spark, lopsided, as_if_large, within
):
    df = table(spark, "id int, group string, value int", lopsided)
    partition_clause = "PARTITION BY `group`" if within else ""
    expected_df = df.selectExpr(
        "id",
        f"row_number() OVER ({partition_clause} ORDER BY value DESC, id) AS number",
    )
    numbered_df = ranking.number_rows(df, [F.desc("value"), "id"], "number", within)
    assert values(numbered_df, "id", "number") == values(expected_df)


def test_exact_quantiles(spark, lopsided, as_if_large):
    df = table(spark, "id int, group string, value int", lopsided)
    sorted_values = {
        group: sorted(
            value
            for _, row_group, value in lopsided
            if row_group == group and value is not None
        )
        for _, group, _ in lopsided
    }
    actual = values(
        ranking.exact_percentiles(df, ["group"], "value", {"p50": 50, "p95": 95})
    )
    assert {row[0]: row[1:] for row in actual} == {
        group: tuple(
            items[ceil(len(items) * percentile / 100) - 1] for percentile in (50, 95)
        )
        for group, items in sorted_values.items()
    }
    medians = dict(values(ranking.exact_median(df, ["group"], "value", "median")))
    assert medians == {group: median(items) for group, items in sorted_values.items()}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, lopsided, as_if_large, how):
    df = table(spark, "id int, group string, value int", lopsided)
    lookup_df = table(
        spark,
        "group string, label int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
    )
    joined_df = skew.salted_join(df, lookup_df, ["group"], "id", how, rows_per_shard=20)
    assert values(joined_df) == values(df.join(lookup_df, "group", how))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, as_if_large
):
    df = spark.range(8_000).selectExpr("id", "if(id % 2 = 0, 1, NULL) AS key")
    joined_df = skew.salted_join(
        df,
        table(spark, "key int, label int", [(1, 1)]),
        ["key"],
        "id",
        rows_per_shard=50,
    )
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 2_000


@pytest.mark.parametrize(
    "size, expected",
    [
        ("-1", -1),
        ("4096b", 4096),
        ("10MB", 10 << 20),
        ("1.5 KiB", 1536),
        ("8.0 EiB", 1 << 63),
        ("2.1E+22 B", 2.1e22),
    ],
)
def test_parse_size_bytes_accepts_config_and_plan_formats(size, expected):
    assert skew.parse_size_bytes(size) == expected


def test_fits_broadcast_requires_size_estimate_within_threshold(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "few"))
    assert skew.fits_broadcast(
        spark.read.parquet(str(tmp_path / "few")).groupBy("id").count()
    )
    # At 8 bytes per row, these fall just below and above the default 10 MiB broadcast threshold.
    assert skew.fits_broadcast(spark.range(1_250_000))
    assert not skew.fits_broadcast(spark.range(1_350_000))
    assert skew.fits_broadcast(spark.range(10**12).limit(5))
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id int")
    assert not skew.fits_broadcast(unknown_size_df)


def test_fits_broadcast_is_false_when_broadcast_is_disabled(spark, as_if_large):
    assert not skew.fits_broadcast(spark.range(1))


def test_group_linked_members_matches_union_find(spark, as_if_large):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 2000), 70)
    pairs = [
        (member, f"chain{i + offset}")
        for i, member in enumerate(chain)
        for offset in (0, 1)
    ]
    pairs += [(member, "hub") for member in range(100, 160)] + [
        (5000, "alone"),
        (5000, "alone"),
        (5000, None),
    ]
    pairs += [(rng.randrange(90), f"link{rng.randrange(120)}") for _ in range(110)]
    groups = []
    for member, link in pairs:
        members, links = {member}, {link} - {None}
        for other in [
            group for group in groups if member in group[0] or link in group[1]
        ]:
            groups.remove(other)
            members, links = members | other[0], links | other[1]
        groups.append((members, links))
    expected = sorted(
        (member, min(members), len(members), len(links))
        for members, links in groups
        for member in members
    )
    assert (
        values(
            graph.group_linked_members(
                table(spark, "member int, link string", pairs), "member", "link"
            )
        )
        == expected
    )


def test_find_roots_handles_long_paths_unknown_parents_and_cycles(spark, as_if_large):
    parents = {0: None, **{node: node - 1 for node in range(1, 40)}, 50: 999, 51: 50}
    parents |= {60: 60, 61: 60, 70: 71, 71: 72, 72: 70, 73: 72, 80: 81, 81: 80}
    expected = [(node, 0, node) for node in range(40)] + [(50, 999, 1), (51, 999, 2)]
    expected += [(node, None, None) for node in parents if node >= 60]
    assert (
        values(
            graph.find_roots(
                table(spark, "id int, parent int", parents.items()), "id", "parent"
            )
        )
        == expected
    )


def collect_marker_matches(spark, patterns, texts):
    compiled_rules = rules.compile_rules(
        table(spark, "marker_id string, pattern string", patterns.items())
    )
    matched_df = rules.match_rules(
        table(spark, "position int, text string", enumerate(texts)),
        "text",
        compiled_rules,
    )
    return [
        row[1:]
        for row in values(
            matched_df,
            "position",
            "markers_matched",
            "matched_marker_ids",
            "matched_text",
        )
    ]


def test_anchors_match_only_at_start_and_end_of_text(spark):
    patterns = {
        "start": r"^feat!:",
        "end": r"done$",
        "dot": r"one.two",
        "price": r"[$]5|\$6",
    }
    texts = [
        "FEAT!: x",
        "intro\nfeat!: x",
        "all done",
        "all done\n",
        "one\ntwo",
        "$5",
        "$6",
        None,
    ]
    assert [ids for _, ids, _ in collect_marker_matches(spark, patterns, texts)] == [
        "start",
        None,
        "end",
        None,
        "dot",
        "price",
        "price",
        None,
    ]


def test_matched_text_is_smallest_match_expanded_to_full_lines(spark):
    patterns = {"moving": r"(^|\n)#+ migration", "gone": r"GEÄNDERT"}
    texts = [
        "intro\n## Migration notes\nrest",
        "z\n## migration\n  geändert \r\ngeändert",
        "é" * 400 + " geändert",
    ]
    assert collect_marker_matches(spark, patterns, texts) == [
        (1, "moving", "intro\n## Migration notes"),
        (2, "gone,moving", "geändert \r"),
        (1, "gone", "é" * 300),
    ]


def test_finds_match_after_very_long_line(spark):
    assert collect_marker_matches(
        spark, {"gone": "is gone"}, ["x" * 300_000 + "\nit is gone"]
    ) == [(1, "gone", "it is gone")]


def test_invalid_patterns_are_logged_and_match_nothing(spark, caplog):
    with caplog.at_level(logging.WARNING):
        assert collect_marker_matches(
            spark, {"open": "(a", "twisted": "a)(b"}, ["(a ab"]
        ) == [(0, None, None)]
    assert "open" in caplog.text and "twisted" in caplog.text


def test_pattern_can_end_in_unterminated_quote_or_comment(spark):
    patterns = {"quote": r"\Qa.b$", "comment": "(?x) br eak # why", "escape": r"\\Q"}
    assert collect_marker_matches(
        spark, patterns, ["x\nsee a.b$ here", "aXb$", "a break now", r"a \Q"]
    ) == [
        (1, "quote", "see a.b$ here"),
        (0, None, None),
        (1, "comment", "a break now"),
        (1, "escape", r"a \Q"),
    ]


def test_match_rules_supports_thousands_of_rules(spark):
    patterns = {f"rule{i:04}": f"<{i}>" for i in range(2001)}
    assert collect_marker_matches(spark, patterns, ["<2000>\n<0> <1000>"]) == [
        (3, "rule0000,rule1000,rule2000", "<0> <1000>")
    ]


def test_bloom_filter_keeps_all_matches_with_few_false_positives_until_saturated(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100).selectExpr("int(id) AS id")
    candidate_ids = values(sieve.apply_bloom_filter(df, keys_df, ["id"], words=256))
    assert (
        set(candidate_ids) >= set(range(0, 100_000, 100)) and len(candidate_ids) < 2_000
    )
    assert sieve.apply_bloom_filter(df, keys_df, ["id"], words=1).count() == 100_000
    assert sieve.bloom_filter_join(df, keys_df, ["id"]).count() == 1_000


def test_small_graph_yields_same_components_without_shuffling_every_iteration(
    spark, shuffled_bytes
):
    edges_df = spark.range(0, 20, 1, 1).selectExpr("id", "id + 1")
    results = []
    distributed_bytes = shuffled_bytes(
        lambda: results.append(
            values(graph.connected_components(edges_df, max_unshuffled=0))
        )
    )
    small_graph_bytes = shuffled_bytes(
        lambda: results.append(values(graph.connected_components(edges_df)))
    )
    assert (
        results == [[(node, 0) for node in range(1, 21)]] * 2
        and small_graph_bytes < distributed_bytes / 10
    )

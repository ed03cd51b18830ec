import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from changescope.llm.curriculum import MixSettings, plan_curriculum, ramp_from_uniform

SCHEMA = "doc_id long, text string, source string"


def corpus(**doc_counts):
    rng = random.Random(0)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (doc_id, "word " * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]


def run_plan_curriculum(
    spark, rows, schedule, settings=MixSettings(), num_partitions=2
):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(num_partitions)
    weight_rows = [
        (source, [None if w is None else float(w) for w in weights])
        for source, weights in schedule
    ]
    docs_with_collisions = docs.selectExpr(
        "*", "'old' AS position", "'old' AS size", "'old' AS doc"
    )
    return plan_curriculum(
        docs_with_collisions,
        spark.createDataFrame(weight_rows, "source string, weights array<double>"),
        settings,
    )


def compute_expected_targets(sizes, weights, budget, max_epochs=3):
    """Compute exact per-source targets by repeatedly capping at ``max_epochs`` and redistributing the excess budget."""
    capped = {}
    while uncapped := {
        source: Fraction(weight)
        for source, weight in weights.items()
        if source not in capped
    }:
        targets = {
            source: (budget - sum(capped.values())) * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        if not (
            over_cap := [
                source
                for source in uncapped
                if targets[source] > max_epochs * sizes[source]
            ]
        ):
            return capped | targets
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


@pytest.mark.parametrize("budget_share", [1, 5])
def test_source_word_counts_match_capped_targets(spark, as_if_large, budget_share):
    rows = corpus(web=600, books=60, code=25, law=3)
    weights = dict(web=1, books=1, code=2, law=9)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    targets = compute_expected_targets(sizes, weights, budget_share * sizes.total())
    schedule = [(source, [weight] * 2) for source, weight in weights.items()]
    usage = sorted(
        run_plan_curriculum(
            spark, rows, schedule, MixSettings(budget_share=budget_share)
        )
        .usage()
        .collect()
    )
    assert [(row.id, row.size, row.source_size) for row in usage] == [
        (n, len(t.split()), sizes[s]) for n, t, s in rows
    ]
    for source, target in targets.items():
        source_rows = [row for row in usage if rows[row.id][2] == source]
        assert (
            source_rows[0].target == pytest.approx(target, rel=1e-12)
            and abs(sum(row.taken for row in source_rows) - target) <= 0.5
        )
        assert (
            np.ptp([len(row.positions) for row in source_rows]) <= 1
            and sum(row.taken % row.size > 0 for row in source_rows) <= 1
        )
    assert all(row.taken <= 3 * row.size for row in usage)


def test_training_order_follows_cumulative_schedule_with_ramps_and_steps(spark):
    rows = corpus(web=1500, books=1500, code=1500)
    knots = (0, 0.5, 0.5, 1)
    schedule = {"web": [8, 1, 3, 0], "books": [0, 1, 3, 5], "code": [0, 0, 4, 5]}
    ordered = (
        run_plan_curriculum(spark, rows, schedule.items(), MixSettings(knots))
        .in_training_order()
        .collect()
    )
    assert [row.position for row in ordered] == list(range(1, len(ordered) + 1))
    *offsets, total = accumulate((row.taken for row in ordered), initial=0)
    assert [row.offset for row in ordered] == offsets and all(
        row.text == rows[row.doc_id][1] for row in ordered
    )
    progress_grid = (np.arange(200_000) + 0.5) / 200_000
    for source, weights in schedule.items():
        shares = np.interp(
            progress_grid,
            knots,
            np.divide(weights, np.sum(list(schedule.values()), axis=0)),
        )
        cumulative_target, source_rows = np.cumsum(shares) / len(
            progress_grid
        ) * total, [row for row in ordered if row.source == source]
        word_counts = np.array([row.taken for row in source_rows])
        midpoints = np.cumsum(word_counts) - word_counts / 2
        assert np.interp(
            [row.progress for row in source_rows], progress_grid, cumulative_target
        ) == pytest.approx(midpoints, abs=2)
        assert np.interp(
            [row.offset / total for row in source_rows],
            progress_grid,
            cumulative_target,
        ) == pytest.approx(midpoints, abs=60)


def test_training_order_depends_on_seed_but_not_partitioning(spark):
    rows = corpus(a=40, b=40)
    schedule = [("a", [1, 0.3]), ("b", [0.1, 0.7])]
    baseline, repartitioned, reseeded = (
        sorted(
            run_plan_curriculum(
                spark, rows, schedule, MixSettings(seed=seed), num_partitions
            )
            .usage()
            .collect()
        )
        for seed, num_partitions in ((0, 1), (0, 5), (1, 1))
    )
    assert baseline == repartitioned != reseeded


def test_handles_edge_case_rows_and_schedules(spark):
    long_text = "word " * 299_994
    rows = [
        (1, None, "a"),
        (2, " \x0b", "b"),
        (None, "x\xa0y z", None),
        *[(3, "x y", "a")] * 2,
        (4, long_text, "c"),
    ]
    schedule = [
        ("a", [1, 1]),
        ("a", [0, 0]),
        ("b", [9, 9]),
        (None, [1]),
        ("c", [1, None]),
        ("d", [-1, -1]),
        ("z", [1]),
    ]
    usage = run_plan_curriculum(
        spark, [*rows, (5, "x", "d"), (6, "x", "unlisted")], schedule
    ).usage()
    assert {row.id: (row.size, row.taken) for row in usage.collect()} == {
        **{1: (0, 0), 2: (0, 0), 5: (1, 0), 6: (1, 0)},
        **{None: (2, 6), 3: (2, 6), 4: (299_994, 299_988)},
    }


def test_empty_input_produces_empty_plan(spark):
    plan = run_plan_curriculum(spark, [], [("a", [1, 1])])
    assert plan.usage().collect() == plan.in_training_order().collect() == []


def test_ramp_preserves_mean_weight_and_is_non_negative(spark):
    def compute_ramp(*weights):
        weights_df = spark.createDataFrame(
            list(enumerate(weights)), "source long, weight long"
        )
        return [row.weights for row in sorted(ramp_from_uniform(weights_df).collect())]

    assert (
        compute_ramp(1, 2, 3) == [[2, 0], [2, 2], [2, 4]]
        and compute_ramp(1, 9) == [[2, 0], [8, 10]]
        and compute_ramp() == []
    )

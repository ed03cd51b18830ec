import random
from itertools import accumulate, groupby
from pathlib import Path

import pytest
from changescope.operators.ranking import with_running_total
from changescope.plans.pages import paginate
from tests.builders import day, model, make_observation, table, values


def test_running_totals_carry_across_blocks(spark):
    df = table(
        spark,
        "key int, place int, size int",
        [(key, 3 * n, n + key) for key in (0, 1) for n in range(30)],
    )
    totals_df = with_running_total(
        df, "key", "place", "size", "so_far", "total", block_size=10
    )
    expected = [
        (key, running_total, 435 + 30 * key)
        for key in (0, 1)
        for running_total in accumulate(range(key, 30 + key))
    ]
    assert values(totals_df, "key", "so_far", "total") == expected


@pytest.mark.parametrize("max_bytes", [3, 101])
def test_paginate_bounds_page_size_and_count(spark, max_bytes):
    rng = random.Random(max_bytes)
    weeks = [
        ["é" * rng.choice([1, 3, 12, 25, 38, 70]) for _ in range(rng.randint(1, 30))]
        for _ in range(60)
    ]
    weeks += [["a" * 49, "b" * 49], ["a" * 49, "b" * 50]]
    rows = [
        (str(week), n, text)
        for week, paragraphs in enumerate(weeks)
        for n, text in enumerate(paragraphs, start=1)
    ]
    paginated_rows = values(
        paginate(
            table(
                spark, "week_label string, paragraph_no long, paragraph string", rows
            ),
            max_bytes,
        )
    )
    assert [row[:3] for row in paginated_rows] == sorted(rows)
    for week, week_rows in groupby(paginated_rows, lambda row: row[0]):
        pages = [list(page) for _, page in groupby(week_rows, lambda row: row[3])]
        assert [page[0][3] for page in pages] == list(range(1, len(pages) + 1))
        for page in pages:
            page_bytes = len("\n\n".join(row[2] for row in page).encode()) + 1
            assert {row[4] for row in page} == {page_bytes} and (
                page_bytes <= max_bytes or len(page) == 1
            )
        total_bytes = len("\n\n".join(weeks[int(week)]).encode()) + 1
        assert len(pages) <= (
            1 if total_bytes <= max_bytes else 1 + 4 * total_bytes / max_bytes
        )

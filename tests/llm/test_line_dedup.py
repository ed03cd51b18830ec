import random
from collections import defaultdict
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changescope.llm.edit_variants import (
    generate_deletion_variants,
    is_within_edit_distance,
)
from changescope.llm.line_dedup import LineMatchSettings, dedup_lines
from tests.llm.corpus import (
    collect_column,
    documents,
    mutate_words,
    make_numbered_documents,
    words,
)

LINES = st.lists(st.sampled_from("ab"), min_size=1, max_size=7)


def edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (left != right))
            )
    return row[-1]


def brute_force(texts: list[str], match: LineMatchSettings) -> list[str]:
    def is_duplicate(a, b) -> bool:
        is_candidate = (
            min(len(a), len(b)) > match.max_edits
            and abs(len(a) - len(b)) <= match.max_edits
        )
        return a == b or is_candidate and edit_distance(a, b) <= match.max_edits

    seen, results = [], []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            tokens = line.split() if match.unit == "word" else line.strip()
            if not tokens or not any(
                is_duplicate(tokens, previous) for previous in seen
            ):
                kept_lines.append(line)
            seen.append(tokens)
        results.append("\n".join(kept_lines))
    return results


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(a=LINES, b=LINES, bound=st.integers(1, 3))
def test_deletion_variant_matching_agrees_with_edit_distance(a, b, bound):
    gaps_by_key = defaultdict(lambda: ([], []))
    for rows, keys, gaps in generate_deletion_variants(pa.array([a, b]), bound):
        for row, key, codes in zip(rows, keys, gaps.to_pylist()):
            gaps_by_key[key][row].append(set(codes))
    has_match = any(
        len(left | right) <= bound
        for sides in gaps_by_key.values()
        for left, right in product(*sides)
    )
    assert (
        has_match
        == is_within_edit_distance(a, b, bound)
        == (edit_distance(a, b) <= bound)
    )


@pytest.mark.parametrize(
    "match",
    [
        LineMatchSettings(),
        LineMatchSettings(max_edits=0),
        LineMatchSettings(max_edits=2),
        LineMatchSettings("character", 1),
    ],
    ids=str,
)
def test_dedup_lines_matches_brute_force(spark, as_if_large, match):
    rng = random.Random(3)
    base_lines = [words(rng, rng.randint(4, 9)) for _ in range(30)]

    def make_line() -> str:
        text = " ".join(mutate_words(rng, rng.choice(base_lines), rng.randint(0, 3)))
        pos = rng.randrange(len(text))
        return rng.choice(
            [
                text,
                text,
                f" {text}\r",
                text[:pos] + "x" + text[pos + rng.randint(0, 1) :],
                "",
                " ",
            ]
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 9))) for _ in range(60)
    ]
    assert collect_column(
        dedup_lines(make_numbered_documents(spark, texts), match), "text"
    ) == brute_force(texts, match)


@pytest.mark.parametrize(
    "match", [LineMatchSettings(), LineMatchSettings(max_edits=2)], ids=str
)
def test_fuzzy_matching_applies_to_all_lines_longer_than_max_edits(spark, match):
    rng = random.Random(4)
    lines = [
        " ".join(rng.choices("fghijklmnopq", k=rng.randint(1, 6))) for _ in range(400)
    ]
    texts = ["a b c d e", "a b c d", "x", "y", *lines]
    actual = collect_column(
        dedup_lines(make_numbered_documents(spark, texts), match), "text"
    )
    assert actual == brute_force(texts, match) and actual[:4] == [
        "a b c d e",
        "",
        "x",
        "y",
    ]


def test_keeps_only_first_of_many_templated_lines(spark):
    texts = [f"Posted by user{i} in the morning\nown{i}" for i in range(3000)]
    assert (
        collect_column(
            dedup_lines(make_numbered_documents(spark, texts)), "removed_lines"
        )
        == [[]] + [[0]] * 2999
    )


def test_handles_edge_case_rows_and_long_texts(spark):
    long_doc = words(random.Random(0), 40_000)
    rows = [
        (None, "same\nunnamed"),
        (9, "same\nlater"),
        (4, "same\n\nsame"),
        (4, "same\n\nsame"),
        (5, None),
        (6, ""),
    ]
    rows += [
        (10, " ".join(long_doc)),
        (11, " ".join(long_doc[:30_000] + long_doc[30_001:])),
        (12, "again\n" * 50_000),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "'old' AS removed_lines", "1 AS doc", "2 AS _spare0"
    )
    result = dedup_lines(docs)
    assert sorted(result.columns) == sorted(docs.columns)
    assert sorted(
        (row.doc_id or 0, row.text, len(row.removed_lines), row.doc)
        for row in result.collect()
    ) == [
        (0, "unnamed", 1, 1),
        (4, "same\n", 1, 1),
        (4, "same\n", 1, 1),
        (5, None, 0, 1),
        (6, "", 0, 1),
        (9, "later", 1, 1),
        (10, " ".join(long_doc), 0, 1),
        (11, "", 1, 1),
        (12, "again\n", 49_999, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []

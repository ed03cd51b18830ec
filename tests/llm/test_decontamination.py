import random
import re

import pytest

from changescope.llm.decontamination import OverlapSettings, find_contamination
from tests.llm.corpus import (
    documents,
    mutate_words,
    make_numbered_documents,
    prose,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(
    text: str, items: list[tuple[int, str]], overlap: OverlapSettings
) -> tuple[int, set[int], list[int]]:
    def tokenize(value: str) -> list[bytes]:
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", value.encode().lower())

    def meets_overlap_threshold(
        doc_window: list[bytes], item_window: list[bytes]
    ) -> bool:
        width = min(overlap.shingle_words, len(item_window))
        matches = [
            doc_window[n : n + width] == item_window[n : n + width]
            for n in range(len(item_window) - width + 1)
        ]
        return 100 * sum(matches) >= overlap.min_percent * len(matches)

    doc_words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_words), overlap.window_words)
        for item_window in (
            item_words[n : n + size] for n in range(len(item_words) - size + 1) if size
        ):
            for start in range(len(doc_words) - size + 1):
                if not set(item_window).isdisjoint(
                    doc_window := doc_words[start : start + size]
                ) and meets_overlap_threshold(doc_window, item_window):
                    hit_positions.update(range(start, start + size))
                    item_ids.add(item_id)
    return len(doc_words), hit_positions, sorted(item_ids)


@pytest.mark.parametrize(
    "overlap", [OverlapSettings(), OverlapSettings(8, 2, 70)], ids=str
)
def test_results_match_brute_force(spark, as_if_large, overlap):
    rng = random.Random(8)
    passages = [words(rng, size) for size in (1, 2, 3, 7, 10, 11, 25, 25)] + [
        ["la"] * 12
    ]
    passages.append(passages[6][5:20] + passages[7][:8])
    items = [(i * 3, " ".join(passage)) for i, passage in enumerate(passages)] + [
        (99, "?!")
    ]

    def sample_fragment() -> list[str]:
        passage = rng.choice(passages)
        suffix = passage[rng.randrange(len(passage)) :]
        return rng.choice(
            [passage, suffix, passage * 2, mutate_words(rng, passage, 1), words(rng, 6)]
        )

    def randomize_format(word: str) -> str:
        return rng.choice([word] * 9 + [word.capitalize()]) + rng.choice(
            [" ", " ", ", ", "\n", "_"]
        )

    texts = [
        "".join(
            randomize_format(word)
            for _ in range(rng.randint(1, 3))
            for word in sample_fragment()
        )
        for _ in range(70)
    ]
    rows = sorted(
        find_contamination(
            make_numbered_documents(spark, texts),
            spark.createDataFrame(items, ITEMS_SCHEMA),
            overlap,
        ).collect()
    )
    actual = [
        (row.n_words, {n for span in row.spans for n in range(*span)}, row.item_ids)
        for row in rows
    ]
    assert actual == [brute_force(text, items, overlap) for text in texts]
    assert [(row.n_hit, row.contaminated) for row in rows] == [
        (len(hits), bool(hits)) for _, hits, _ in actual
    ]
    assert 10 < sum(row.contaminated for row in rows) < 70


def test_handles_nulls_duplicates_and_very_long_text(spark):
    long_text = prose(random.Random(0), 100_000) + " Secret answer"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "secret answer"),
        (4, "secret answer"),
        (4, "clean"),
        (None, "no name"),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "'old' AS spans", "'old' AS n_words", "7 AS doc", "8 AS words"
    )
    items = spark.createDataFrame(
        [(1, "secret answer"), (1, "secret answer"), (2, None), (None, "no name")],
        ITEMS_SCHEMA,
    )
    actual = find_contamination(docs, items.selectExpr("*", "0 AS doc_id")).collect()
    assert sorted(
        (row.doc_id or 0, row.n_words, row.n_hit, row.item_ids, row.doc)
        for row in actual
    ) == [
        (0, 2, 2, [], 7),
        (1, 0, 0, [], 7),
        (2, 0, 0, [], 7),
        (3, 100_002, 2, [1], 7),
        (4, 1, 0, [], 7),
        (4, 2, 2, [1], 7),
        (4, 2, 2, [1], 7),
    ]


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    (row,) = find_contamination(
        make_numbered_documents(spark, ["a b"]), spark.createDataFrame([], ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.spans, row.contaminated) == (2, [], False)

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from changescope.llm import near_duplicates
from changescope.llm.crowds import CandidatePairGenerator
from changescope.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from changescope.llm.shingles import MinHashSettings
from tests.llm.corpus import (
    documents,
    mutate_words,
    make_numbered_documents,
    prose,
    words,
)


def shingle_set(text: str | None) -> set[tuple[bytes, ...]]:
    tokens = re.findall(rb"\S+", (text or "").encode().lower())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def are_near_duplicates(a: set, b: set) -> bool:
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def brute_force(texts: list[str | None]) -> list[tuple]:
    shingle_sets, labels = list(map(shingle_set, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and are_near_duplicates(
            shingle_sets[a], shingle_sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (id_, len(shingle_sets[id_]), label, label == id_)
        for id_, label in enumerate(labels)
    ]


def make_near_duplicate_corpus() -> list[str | None]:
    rng = random.Random(5)
    base, omitted_base, passage, chain_doc = (
        words(rng, 120),
        words(rng, 70),
        words(rng, 60),
        words(rng, 100),
    )
    texts = [base] * 20 + [
        mutate_words(rng, base, rng.randint(1, 6)) for _ in range(60)
    ]
    texts += [mutate_words(rng, omitted_base, 2) for _ in range(70)]
    texts += [passage + words(rng, rng.randint(5, 60)) for _ in range(50)]
    texts += [chain_doc := mutate_words(rng, chain_doc, 2) for _ in range(25)]
    texts += [words(rng, rng.randint(1, 40)) for _ in range(30)]
    texts = [" ".join(text) for text in texts] + [
        None,
        "",
        " \n",
        None,
        "A b",
        "a\tB",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("max_paired_bucket", [1, 6, 1000])
def test_components_match_brute_force_for_any_bucket_size_limit(
    spark, as_if_large, max_paired_bucket
):
    texts = make_near_duplicate_corpus()
    actual = find_near_duplicates(
        make_numbered_documents(spark, texts), max_paired_bucket=max_paired_bucket
    )
    assert sorted(map(tuple, actual.collect())) == brute_force(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(1)
    at_threshold = [f"w{i}" for i in range(104)]
    long_doc = words(rng, 60_000)
    below_threshold = [f"v{i}" for i in range(105)]
    texts = [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:79],
        long_doc,
        long_doc[5_000:],
        long_doc[:30_000] + words(rng, 30_000),
    ]
    actual = sorted(
        find_near_duplicates(
            make_numbered_documents(spark, [" ".join(text) for text in texts])
        ).collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 4, 6]


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHashSettings(bands=500)
    texts = [" ".join(map(str, range(start, start + 304))) for start in (0, 100)]
    first, second = np.array(
        minhash.sketches(pa.array(texts)).field("signature").to_pylist()
    )
    assert np.mean(first == second) == pytest.approx(0.5, abs=0.04)
    assert 0.5 < MinHashSettings().min_agreements / MinHashSettings().n_hashes < 0.6


@pytest.mark.parametrize("length", [1, 300, 300_000])
def test_minhashes_of_unrelated_texts_rarely_collide_at_any_length(length):
    texts = [" ".join(f"{letter}{i}" for i in range(length)) for letter in "abcd"]
    signatures = np.array(
        MinHashSettings().sketches(pa.array(texts)).field("signature").to_pylist()
    )
    assert (
        max(np.sum(first == second) for first, second in combinations(signatures, 2))
        <= 1
    )


def test_generates_one_candidate_pair_per_near_duplicate_and_none_for_partial_overlap(
    spark,
):
    near_dups = [[*range(100), -node] for node in range(1, 201)]
    partial_overlaps = [
        [*range(1000, 1050), *range(node * 10_000, node * 10_000 + 40)]
        for node in range(1, 201)
    ]
    rows = [
        (node, len(shingles), shingles)
        for node, shingles in enumerate(near_dups + partial_overlaps)
    ]
    generator = CandidatePairGenerator(
        spark.createDataFrame(rows, "node long, size long, shingles array<long>"), 75
    )
    likely_pairs = generator.likely_pairs()
    assert sorted(map(tuple, likely_pairs.collect())) == [
        (node, 199) for node in range(199)
    ]
    assert generator.between(likely_pairs.toDF("node", "root")).all_pairs().isEmpty()


def test_comparisons_scale_linearly_for_templated_documents(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_confirm = near_duplicates._confirmed_links
    template = words(rng, 200)

    def count_and_confirm(pairs, *args):
        pair_counts[-1] += pairs.count()
        return original_confirm(pairs, *args)

    def fill_template():
        return " ".join(
            f"slot{pos}is{rng.randrange(4)}" if pos % 20 == 10 else word
            for pos, word in enumerate(template)
        )

    monkeypatch.setattr(near_duplicates, "_confirmed_links", count_and_confirm)
    for size in (500, 1000):
        pair_counts.append(0)
        texts = [fill_template() for _ in range(size)]
        assert sorted(
            map(
                tuple,
                find_near_duplicates(make_numbered_documents(spark, texts)).collect(),
            )
        ) == brute_force(texts)
    print("pairs compared:", pair_counts)
    assert pair_counts[1] <= 2.5 * pair_counts[0] and pair_counts[1] <= 8 * 1000


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (prose(random.Random(seed), 40) for seed in range(3))
    rows = [
        (None, text_a),
        (7, text_a + " more"),
        (7, text_a + " more"),
        (7, text_b),
        (3, text_b),
        (None, text_c),
        (None, None),
    ]
    actual = find_near_duplicates(
        documents(spark, rows).selectExpr("*", "1 AS kept", "2 AS doc")
    ).collect()
    assert sorted(
        ((row.doc_id, row.component_id, row.kept) for row in actual), key=repr
    ) == [
        (3, 3, True),
        (7, 3, False),
        (7, 7, True),
        (7, 7, True),
        (None, 7, False),
        (None, None, True),
        (None, None, True),
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = prose(random.Random(0), 40)
    rows = [
        (2, text),
        (2, text),
        (2, text.upper().replace("É", "é").replace("Ñ", "ñ")),
        (5, text),
        (6, None),
        (7, ""),
    ]
    deduped = drop_near_duplicates(
        documents(spark, rows).selectExpr("*", "map(1, 2) AS component", "0 AS _spare0")
    )
    assert deduped.columns == ["doc_id", "text", "component", "_spare0"]
    assert sorted(row.doc_id for row in deduped.collect()) == [2, 6, 7]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []

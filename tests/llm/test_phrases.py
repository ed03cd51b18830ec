import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from changescope.llm import pair_tiles, phrases
from changescope.llm.phrases import mine_collocations
from tests.llm.corpus import words


def brute_force(rows, min_count, max_words=5, absorbed_percent=100):
    counts_by_lang, results = defaultdict(Counter), []
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            tokens = re.findall(r"[^\x20\x09]+", segment)
            for width in range(1, max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(tokens[start:] for start in range(width)))
                )
    for lang, counts in counts_by_lang.items():
        n, scored, max_superphrase_freq = (
            sum(count for phrase, count in counts.items() if len(phrase) == 1),
            [],
            Counter(),
        )
        candidates = {
            phrase: freq
            for phrase, freq in counts.items()
            if len(phrase) > 1 and freq >= min_count
        }
        for phrase, freq in candidates.items():
            for subphrase in {
                phrase[start:end] for start in range(5) for end in range(6)
            } - {phrase}:
                max_superphrase_freq[subphrase] = max(
                    max_superphrase_freq[subphrase], freq
                )
        for phrase, freq in candidates.items():
            if 100 * max_superphrase_freq[phrase] < absorbed_percent * freq:
                split_counts = [
                    (counts[phrase[:k]], counts[phrase[k:]])
                    for k in range(1, len(phrase))
                ]
                score, k = min(
                    (1000 * freq * n // (left * right), k)
                    for k, (left, right) in enumerate(split_counts)
                )
                scored.append((" ".join(phrase), freq, *split_counts[k], n, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0]))
        results += [(lang, rank, *row) for rank, row in enumerate(scored, 1)]
    return sorted(results)


def collect_collocations(spark, rows, *options):
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(3)
    with_conflicting_columns = docs.selectExpr(
        "*", "1 AS phrase", "2 AS count", "3 AS words"
    )
    return sorted(
        map(tuple, mine_collocations(with_conflicting_columns, *options).collect())
    )


def make_edge_case_corpus():
    rng = random.Random(0)
    vocabulary = [*words(rng, 9000), "É", "x" * 100]
    collocations = [
        "New York",
        "ha ha ha ha ha ha",
        "as a\tmatter of  FACT then",
        f"É {'x' * 100}",
        "no\xa0break \x00 😀",
    ]
    separators = [" "] * 30 + list(".,;:!?\n\x0b\f\r\t")

    def make_text():
        parts = (
            rng.choice(
                rng.choice([vocabulary, vocabulary, vocabulary[:5], collocations])
            )
            for _ in range(150)
        )
        return "".join(part + rng.choice(separators) for part in parts)

    rows = [
        (make_text(), rng.choice(["en", "en", "pt BR", "", "und", None]))
        for _ in range(150)
    ]
    return (
        rows
        + rows[:9] * 2
        + [(None, "en"), ("", None), ("...", "xx"), ("new", "en"), ("york", "en")]
    )


@pytest.mark.parametrize(
    ("broadcast_ranks", "tasks_per_merge", "absorbed"),
    [(1 << 19, 512, 100), (7, 1, 60)],
)
def test_collocations_match_brute_force_for_any_rank_lookup_strategy(
    spark, as_if_large, monkeypatch, broadcast_ranks, tasks_per_merge, absorbed
):
    monkeypatch.setattr(phrases, "TASKS_PER_MERGE", tasks_per_merge)
    rows = make_edge_case_corpus()
    expected = brute_force(rows, 3, 5, absorbed)
    assert (
        collect_collocations(spark, rows, 3, 5, absorbed, broadcast_ranks) == expected
    )
    assert {row[2].count(" ") for row in expected} == {1, 2, 3, 4}


def test_long_text_is_not_truncated(spark):
    rows = [("to be or not to be " * 150_000, "en"), ("not to", "en")]
    assert collect_collocations(spark, rows, 100, 3) == brute_force(rows, 100, 3)


@pytest.mark.parametrize("rows", [[], [(None, None), ("too rare", "en")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert collect_collocations(spark, rows) == []


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**13 + 1
    left = 10**14 + 7
    right = 3 * 10**13 + 11
    n = 10**15 + 3
    schema = "lang string, words array<string>, count long, n long, prefixes array<long>, suffixes array<long>"
    df = spark.createDataFrame(
        [("en", ["a", "b"], freq, n, [left, freq], [freq, right])], schema
    )
    assert phrases.with_scores(df).first().score == 1000 * freq * n // (left * right)


def test_dense_and_sparse_tile_counts_merge_across_passes(monkeypatch):
    monkeypatch.setattr(pair_tiles, "_ENTRIES_PER_PASS", 5000)
    monkeypatch.setattr(pair_tiles, "_DENSE_ENTRIES", 1000)
    left, right = (
        np.minimum(np.random.default_rng(0).zipf(1.15, (2, 60_000)), 2**31) - 1
    )
    partial_counts = pair_tiles.count_occurrences(
        np.array_split(pair_tiles.encode_pair_keys(left, right), 40)
    )
    rows = pa.Table.from_batches(
        [pair_tiles.to_strip_batch(*partial) for partial in partial_counts]
    ).sort_by("strip")
    merged = [
        zip(*pair_tiles.decode_pair_keys(keys), counts)
        for keys, counts in pair_tiles.merge_strips(rows.to_batches(3))
    ]
    expected = [(*pair, count) for pair, count in Counter(zip(left, right)).items()]
    assert sorted(entry for entries in merged for entry in entries) == sorted(expected)

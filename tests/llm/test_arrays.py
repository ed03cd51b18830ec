import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changescope.llm.arrays import (
    WordCache,
    EncodedWords,
    hash_strings,
    sum_segments,
    iter_slices,
)
from changescope.llm.frames import labelled_sample
from tests.llm.corpus import documents, make_numbered_documents


def test_iter_slices_yields_all_values_intact():
    texts = pa.array(["ab", None, "c" * 50, "", "de", "f"])
    chunks = [chunk.to_pylist() for chunk in iter_slices(texts, 4)]
    assert sum(chunks, []) == texts.to_pylist() and len(chunks) == 2


def test_sum_segments_returns_zero_for_empty_segments():
    assert sum_segments(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_word_split_skips_whitespace_and_null_texts():
    words = EncodedWords.split(pa.array(["unused", " a\tb a ", None, "", "é\xa0b"])[1:])
    assert words.counts.tolist() == [3, 0, 0, 1]
    assert words.distinct.take(words.codes).to_pylist() == ["a", "b", "a", "é\xa0b"]


def test_hashes_depend_only_on_string_value():
    strings = pa.array(["", "\0", "\0\0", "ab", "ba", "ab"])
    hashes = hash_strings(strings)
    assert (
        len(set(hashes)) == 5 and hashes[3] == hashes[5] == hash_strings(strings[3:])[0]
    )


def test_word_cache_reuses_results_until_full():
    computed = []

    def compute_lengths(words):
        computed.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, max_bytes=100)
    assert cache(pa.array(["a", "bb"])).to_pylist() == [1, 2]
    assert cache(pa.array(["c" * 200, "a"])).to_pylist() == [200, 1]
    assert cache(pa.array(["bb"])).to_pylist() == [2]
    assert computed == ["a", "bb", "c" * 200, "bb"]


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = make_numbered_documents(
        spark, [f"text {i:03}" for i in range(60)] + ["x" * 500]
    )
    labels = docs.selectExpr("doc_id", "1")
    byte_limited = labelled_sample(docs, labels, 50, 100, "doc_id", "text").collect()
    row_limited = labelled_sample(
        docs.repartition(5), labels, 12, 400, "doc_id", "text"
    ).collect()
    assert len(byte_limited) == 12 and sorted(byte_limited) == sorted(row_limited)


def test_sample_deduplicates_document_label_pairs(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, None), (None, "b"), (3, "c")])
    labels = spark.createDataFrame(
        [(1, 0), (1, 0), (1, 1), (2, 1), (None, 1), (3, None)], "id long, label int"
    )
    sample = labelled_sample(docs, labels, 50, 100, "doc_id", "text").collect()
    assert sorted((row["text"] or "", row["label"]) for row in sample) == [
        ("", 1),
        ("a", 0),
        ("a", 1),
    ]

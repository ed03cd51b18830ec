"""Validate the built-in queries on the sample tables against SQL, reference tokenizers, labels and page markup."""

import html
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from changescope.llm import queries
from changescope.llm.inputs import PIECE_BPE, WORD_BPE, tokenizer_file
from tests.llm.test_curriculum import compute_expected_targets
from tests.sql_comparison import assert_matches_sql


@pytest.fixture(scope="module")
def texts(data_dir) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def labels(data_dir) -> pa.Table:
    table = pq.read_table(f"{data_dir}/labels.parquet")
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2
        for doc_id in table["doc_id"].to_pylist()
    ]
    return table.append_column("is_held_out", pa.array(is_held_out))


@pytest.fixture(scope="module")
def without_held_out_labels(data_dir, labels, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tables_dir / "documents.parquet"
    )
    pq.write_table(
        labels.filter(~labels["is_held_out"].to_numpy()), tables_dir / "labels.parquet"
    )
    return str(tables_dir)


@pytest.mark.parametrize(
    "name",
    [
        "nearest_embeddings",
        "near_duplicate_groups",
        "benchmark_contamination",
        "phrase_collocations",
    ],
)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), queries.equivalent_sql(name), data_dir
    )


def test_piece_encodings_match_sentencepiece(spark, data_dir, texts):
    result = queries.piece_encodings(spark, data_dir).toArrow().sort_by("doc_id")
    assert result["token_ids"].to_pylist() == SentencePieceProcessor(
        model_file=tokenizer_file(PIECE_BPE)
    ).encode(texts)
    assert all(result["is_lossless"].to_pylist())


def test_token_counts_match_reference_tokenizer(spark, data_dir, texts):
    encodings = Tokenizer.from_file(tokenizer_file(WORD_BPE)).encode_batch(
        texts, add_special_tokens=False
    )
    expected = [
        (len(text.encode()), len(tokens), len(tokens) > 2048)
        for text, tokens in zip(texts, encodings)
    ]
    assert [
        row[1:]
        for row in sorted(queries.document_token_counts(spark, data_dir).collect())
    ] == expected


def test_line_dedup_removes_duplicates_and_preserves_other_lines(
    spark, data_dir, texts
):
    rows = sorted(queries.deduplicated_lines(spark, data_dir).collect())
    kept_lines = [line for row in rows for line in row.text.split("\n") if line.strip()]
    assert (
        len(kept_lines)
        == len(set(kept_lines))
        > 0.95 * len({line for text in texts for line in text.split("\n")})
    )
    for row, text in zip(rows, texts, strict=True):
        assert row.text == "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if n not in row.removed_lines
        )


def test_quality_selection_agrees_with_held_out_labels(
    spark, without_held_out_labels, labels
):
    graded = queries.quality_grades(spark, without_held_out_labels).toArrow()
    held_out = labels.filter(labels["is_held_out"]).join(graded, "doc_id")
    assert (
        np.mean(held_out["selected"].to_numpy() == held_out["quality"].to_numpy())
        >= 0.97
    )


def test_toxicity_agrees_with_held_out_labels_without_leakage(
    spark, data_dir, without_held_out_labels, labels
):
    scores = queries.toxicity_scores(spark, data_dir).toArrow().sort_by("doc_id")
    assert scores == queries.toxicity_scores(
        spark, without_held_out_labels
    ).toArrow().sort_by("doc_id")
    labelled = labels.join(scores, "doc_id")
    assert labelled["held_out"] == labelled["is_held_out"]
    held_out = labelled.filter(labelled["held_out"])
    predicted = held_out["predicted"].to_numpy()
    toxic = held_out["toxic"].to_numpy()
    assert 2 * (predicted & toxic).sum() / (predicted.sum() + toxic.sum()) >= 0.75
    assert queries.TOXICITY_THRESHOLD not in scores["language_threshold"].to_pylist()


def article_text(page: dict) -> str:
    parts = re.split(
        r"<[^>]*>", re.search(r"<article>(.*)</article>", page["html"], re.S)[1]
    )
    return "\n".join(
        " ".join(html.unescape(part).split()) for part in parts if part.strip()
    )


def test_page_texts_match_article_blocks(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := article_text(page), len(text))
        for page in pages
    ]
    assert sorted(map(tuple, queries.page_texts(spark, data_dir).collect())) == expected


def test_extracts_articles_without_semantic_tags_or_classes(spark, data_dir, tmp_path):
    pages = (
        pq.read_table(Path(data_dir).with_name("sf0.1") / "pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    tag_pattern = re.compile(r"<(/?)(nav|article|footer|div)\b[^>]*>")
    unmarked_pages = [
        page | {"html": tag_pattern.sub(r"<\1div>", page["html"])} for page in pages
    ]
    pq.write_table(pa.Table.from_pylist(unmarked_pages), tmp_path / "pages.parquet")
    actual = sorted(queries.page_texts(spark, str(tmp_path)).collect())
    assert sum(
        row.text == article_text(page) for row, page in zip(actual, pages, strict=True)
    ) == len(pages)


def test_source_mix_meets_weighted_targets(spark, data_dir, texts):
    sources = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["source"]
        .to_pylist()
    )
    rows = sorted(queries.source_mix(spark, data_dir).collect())
    sizes = Counter()
    sampled_sizes = Counter()
    for row, source, text in zip(rows, sources, texts, strict=True):
        assert row.size == len(text.encode().split()) and row.taken <= 3 * row.size
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
    targets = compute_expected_targets(
        sizes,
        {source: n % 3 + 1 for n, source in enumerate(sorted(sizes))},
        sizes.total(),
    )
    assert [row.target for row in rows] == pytest.approx(
        [targets[source] for source in sources], rel=1e-12
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )

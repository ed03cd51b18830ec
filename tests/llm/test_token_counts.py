import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changescope.llm.inputs import WORD_BPE, tokenizer_file
from changescope.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.corpus import collect_column, documents, make_numbered_documents

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x1c",
    "'s",
    "'",
    "the",
    "ΟΔΟΣ",
    "İ",
    "é",
    "42",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


@cache
def counter_and_library(name: str) -> tuple[TokenCounter, Tokenizer]:
    definition = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return TokenCounter(definition), Tokenizer.from_str(definition)


def get_reference_token_counts(
    texts: list[str | None], name: str = WORD_BPE
) -> list[int]:
    return [
        len(counter_and_library(name)[1].encode(text or "", add_special_tokens=False))
        for text in texts
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(texts=st.lists(TEXTS, max_size=4))
def test_counts_match_reference_tokenizer_on_arbitrary_text(name, texts):
    assert counter_and_library(name)[0].count(
        pa.array(texts, pa.string())
    ).to_pylist() == get_reference_token_counts(texts, name)


def test_rejects_tokenizer_that_does_not_split_on_whitespace():
    definition = json.loads(
        Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="white space"):
        TokenCounter(json.dumps(definition))


def test_null_empty_and_very_long_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "ab" * 100_000,
        "so many words, " * 200_000,
        "a<|startoftext|>b",
    ]
    assert collect_column(
        count_tokens(make_numbered_documents(spark, texts), tokenizer_file(WORD_BPE)),
        "n_tokens",
    ) == get_reference_token_counts(texts)


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    docs_df = documents(spark, [(None, "one two")] * 2).selectExpr(
        "*", "'old' AS n_tokens", "map(1, 2) AS extra"
    )
    counts_df = count_tokens(docs_df, tokenizer_file(WORD_BPE))
    assert [tuple(row) for row in counts_df.collect()] == [
        (None, "one two", 2, {1: 2})
    ] * 2
    assert count_tokens(documents(spark, []), tokenizer_file(WORD_BPE)).collect() == []

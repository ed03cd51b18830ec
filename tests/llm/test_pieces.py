import random
import tracemalloc
from functools import cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from changescope.llm.inputs import PIECE_BPE, tokenizer_file
from changescope.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from changescope.llm.suffix_array import find_all
from tests.llm.corpus import documents, make_numbered_documents

FRAGMENTS = [
    " ",
    "   ",
    " " * 17,
    "\n",
    "▁",
    "\0",
    *"the in tion aaa .... ==== 梦 😀 <s> <0x41>".split(),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)
examples = settings(deadline=None, database=None, derandomize=True, max_examples=80)


@cache
def codec_and_library(kind: str = "bpe") -> tuple[PieceCodec, SentencePieceProcessor]:
    model = sentencepiece_model_pb2.ModelProto.FromString(
        Path(tokenizer_file(PIECE_BPE)).read_bytes()
    )
    if kind == "unigram":
        # Reuse the BPE vocabulary with synthetic scores that sum without floating-point rounding.
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -1 - piece_id % 64 / 8
    serialized = model.SerializeToString()
    return PieceCodec(serialized), SentencePieceProcessor(model_proto=serialized)


@examples
@given(
    text=st.lists(st.integers(0, 2), max_size=90),
    patterns=st.lists(st.lists(st.integers(0, 2), max_size=4), min_size=1, max_size=6),
)
def test_suffix_array_search_matches_linear_scan(text, patterns):
    patterns = [*patterns, text[3:43]]
    padded = np.array([pattern + [0] * (40 - len(pattern)) for pattern in patterns])
    matches = find_all(
        np.array(text * 2, np.int32), padded, np.array(list(map(len, patterns)))
    )
    assert sorted(zip(*matches)) == [
        (start, pattern_id)
        for start in range(2 * len(text))
        for pattern_id, pattern in enumerate(patterns)
        if pattern and (text * 2)[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@examples
@given(texts=st.lists(TEXTS, max_size=8))
def test_encode_matches_sentencepiece_on_arbitrary_text(kind, texts):
    codec, reference = codec_and_library(kind)
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@examples
@given(
    lists=st.lists(
        st.lists(
            st.integers(0, 300) | st.sampled_from([1, 2, 28705, 31999]), max_size=6
        ),
        max_size=6,
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(lists):
    codec, reference = codec_and_library()
    decoded = codec.decode(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        reference.decode(ids) if ids else "" for ids in lists
    ]


def test_encoding_many_unseen_words_uses_bounded_memory():
    rng = random.Random(5)
    # Random words are nearly all unique, so memoization does not help.
    texts = [
        " ".join("".join(rng.choices(ascii_letters, k=9)) for _ in range(100))
        for _ in range(400)
    ]
    codec = PieceCodec(Path(tokenizer_file(PIECE_BPE)).read_bytes(), memo_bytes=1 << 10)
    tracemalloc.start()
    try:
        encoded = codec.encode_and_check(pa.array(texts))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 30 << 20
    assert encoded.field("token_ids").to_pylist() == codec_and_library()[1].encode(
        texts
    )
    assert encoded.field("is_lossless").to_pylist() == [True] * 400


def test_round_trips_null_empty_and_long_texts(spark):
    texts = [
        None,
        "",
        " ",
        "  two\r\nlines\t",
        "ab" * 60_000,
        "so many words, " * 150_000,
        "a▁b",
    ]
    encoded = encode_pieces(
        make_numbered_documents(spark, texts), tokenizer_file(PIECE_BPE)
    )
    result = (
        decode_pieces(encoded, tokenizer_file(PIECE_BPE))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert result["token_ids"] == [
        codec_and_library()[1].encode(text or "") for text in texts
    ]
    assert result["n_tokens"] == list(map(len, result["token_ids"]))
    assert result["text"] == ["", *texts[1:-1], "a b"]
    assert result["is_lossless"] == [True] * 6 + [False]


def test_null_and_out_of_vocabulary_ids_decode_as_unknown(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (NULL), (array(NULL)), (array(-1)), (array(32000)) AS t(token_ids)"
    )
    decoded = decode_pieces(df.coalesce(1), tokenizer_file(PIECE_BPE))
    assert [row.text for row in decoded.collect()] == ["", " ⁇ ", " ⁇ ", " ⁇ "]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = documents(spark, [(None, "the")] * 2).selectExpr(
        "*", "'old' AS token_ids", "7 AS _spare0"
    )
    rows = [
        row.asDict() for row in encode_pieces(docs, tokenizer_file(PIECE_BPE)).collect()
    ]
    assert (
        rows
        == [
            dict(
                doc_id=None,
                text="the",
                token_ids=[272],
                _spare0=7,
                n_tokens=1,
                is_lossless=True,
            )
        ]
        * 2
    )
    assert (
        encode_pieces(documents(spark, []), tokenizer_file(PIECE_BPE)).collect() == []
    )

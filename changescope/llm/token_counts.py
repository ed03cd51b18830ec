"""Count byte-pair encoding (BPE) tokens without generating token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from changescope.llm.arrays import WordCache, EncodedWords, sum_segments
from changescope.llm.frames import map_slices, cache_per_worker, sanitize_utf8

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_SPACING_PROBE = "One two,  three.\nFour \n\n five's 67 \t(eight)\r\n"
# Possible first bytes of a UTF-8 whitespace character: control characters, the space and four lead bytes.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges in a word, always merging the lowest-ranked pair first and the leftmost on a tie.

    Symbols are stored in a doubly linked list and mergeable pairs in a heap, so a word of n symbols takes O(n log n)
    time. Stale heap entries, whose pair has changed since they were pushed, are skipped when popped.
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is a sentinel for both ends of the list, at index n and at index -1.
    nodes = [*symbols, None]
    next_indices = list(range(1, len(nodes) + 1))
    prev_indices = list(range(-1, len(nodes)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = None
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        n_merges += 1
        if (rank := get_rank((nodes[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, nodes[next_index]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


def _find_whitespace_run_ends(content: np.ndarray) -> np.ndarray:
    """Return the positions of the spaces and line feeds that end a run of whitespace."""
    is_space = (content == ord(" ")) | (content == ord("\n"))
    return np.flatnonzero(is_space[:-1] & ~_MAY_START_SPACE[content[1:]])


class TokenCounter:
    """Token counter for a ``tokenizers`` JSON config. The library only handles normalisation and pre-tokenization."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS
        ):
            raise ValueError(
                f"only BPE models without {', '.join(_UNSUPPORTED_MODEL_OPTIONS)} can be counted"
            )
        for token in added_tokens:
            if re.search(r"\s", token["content"]) or any(
                map(token.get, _UNSUPPORTED_TOKEN_OPTIONS)
            ):
                raise ValueError(
                    "added tokens must be plain strings without white space"
                )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._vocabulary = set(model["vocab"])
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._require_independent_chunks()
        self._word_tokens = lru_cache(1 << 18)(self._count_word)
        self._chunk_tokens = WordCache(
            lambda chunks: pa.array(
                map(self._count_chunk, chunks.to_pylist()), pa.int64()
            )
        )

    def _words(self, text: str) -> list[str]:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return (
            [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]
            if self._pre_tokenizer
            else [text]
        )

    def _require_independent_chunks(self) -> None:
        chunks = EncodedWords.cut(pa.array([_SPACING_PROBE]), _find_whitespace_run_ends)
        chunked_words = [
            word
            for chunk in chunks.distinct.take(chunks.codes).to_pylist()
            for word in self._words(chunk)
        ]
        if chunked_words != self._words(_SPACING_PROBE):
            raise ValueError("the tokenizer must end a word at white space")

    def _count_word(self, word: str) -> int:
        symbols = [*word[:-1], word[-1] + self._word_end]
        if not self._vocabulary.issuperset(symbols):
            symbols = [symbol for symbol in symbols if symbol in self._vocabulary]
        return len(symbols) - count_merges(symbols, self._ranks)

    def _count_chunk(self, chunk: str) -> int:
        parts = self._special.split(chunk)
        return (
            len(parts)
            - 1
            + sum(
                self._word_tokens(word) for part in parts for word in self._words(part)
            )
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text. Each distinct whitespace-delimited chunk is processed once."""
        chunks = EncodedWords.cut(texts, _find_whitespace_run_ends)
        return pa.array(
            sum_segments(
                self._chunk_tokens(chunks.distinct).to_numpy()[chunks.codes],
                chunks.offsets,
            )
        )


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``: each text's token count under the BPE tokenizer defined in a ``tokenizers`` JSON file.

    A word's count is its initial symbols minus its merges; no token ids are generated. No special tokens, truncation
    or padding are applied, and a special token's string inside a text counts as one token. The file is read on the
    driver. There is no shuffle, and a task's memory is bounded by its longest text.

    Null and empty texts have 0 tokens. Each input row, including duplicates, produces one output row, and empty input
    produces empty output. Other columns pass through, nulls included, but an existing ``n_tokens`` is overwritten.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Fail fast on the driver, rather than in every task, if the tokenizer is unsupported.
    TokenCounter(tokenizer_json)
    count_fn = cache_per_worker(
        docs.sparkSession, lambda: TokenCounter(tokenizer_json).count
    )
    return docs.withColumn(
        "n_tokens", map_slices(sanitize_utf8(text_col), count_fn, "long")
    )

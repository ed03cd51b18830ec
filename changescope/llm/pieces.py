"""SentencePiece encoding and decoding.

Encoding concatenates the distinct words in a slice of texts and uses a suffix array to find every occurrence of every
piece. These lattice edges are sorted by position and relaxed from left to right, processing shared word prefixes only
once. The model type determines when an edge is selected:

* In a unigram model, when it gives the highest total score so far (Viterbi).
* In a BPE model, when it is compatible with the preceding selected edge, meaning that merging the characters of the
  two pieces reproduces those pieces. A sequence of pieces is the BPE encoding of its text if and only if all adjacent
  pairs are compatible, so one edge is selected at each position and the ids match the standard merge procedure.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from changescope.llm.arrays import (
    WordCache,
    EncodedWords,
    to_binary_array,
    flatten_strings,
    get_lengths,
    list_array,
    lengths_to_offsets,
    iter_slices,
)
from changescope.llm.frames import (
    map_slices,
    cache_per_worker,
    sanitize_utf8,
    with_struct_fields,
)
from changescope.llm.suffix_array import find_all

_SPACE = "▁"
# A lone surrogate cannot appear in any text or piece, so it prevents edges from crossing word boundaries.
_SEPARATOR = "\ud800"
_NO_PIECE = -1
# An index and its edges use about 300 times as much memory as the indexed words.
_BYTES_PER_INDEX = 1 << 17
_IDS_PER_DECODING = 1 << 16
_CACHE_BYTES = 32 << 20
# Prime, so that piece pairs hash evenly across the cache slots.
_PAIR_SLOTS = 2_097_143
_INVALID_BYTE = re.compile("[\udc80-\udcff]")

Edges = Iterable[tuple[int, int, int]]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)


def _find_space_run_starts(content: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each run of space markers."""
    first, second, third = _SPACE.encode()
    marker_offsets = np.flatnonzero(
        (content[:-2] == first) & (content[1:-1] == second) & (content[2:] == third)
    )
    return marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]


def _map_shared_prefix_positions(text: np.ndarray) -> np.ndarray:
    """Map each character boundary to the matching one in the first of the consecutive words sharing that prefix."""
    starts = np.flatnonzero(text == ord(_SEPARATOR))
    positions = np.arange(len(text))
    lengths = np.diff(starts, append=len(text))
    prev_word_positions = positions - np.repeat(np.diff(starts, prepend=0), lengths)
    mismatch_counts = np.cumsum(text != text[prev_word_positions])
    parents = np.where(
        mismatch_counts == np.repeat(mismatch_counts[starts], lengths),
        prev_word_positions,
        positions,
    )
    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return np.concatenate([[0], parents + 1])


class PieceCodec:
    """Codec for a serialized model. The SentencePiece library is used only to parse the model and normalize text."""

    def __init__(self, serialized: bytes, memo_bytes: int = _CACHE_BYTES):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        piece_types = model.SentencePiece
        self._pieces = [
            entry.piece if entry.type == piece_types.NORMAL else ""
            for entry in model.pieces
        ]
        self._scores = [entry.score for entry in model.pieces]
        self._score_of = {
            piece: score for piece, score in zip(self._pieces, self._scores) if piece
        }
        if trainer.model_type not in (trainer.BPE, trainer.UNIGRAM):
            raise ValueError("only BPE and unigram models are supported")
        if any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        if any(_SPACE in piece.lstrip(_SPACE) for piece in self._pieces):
            raise ValueError("no piece may run from one word into the next")
        if not set("".join(self._pieces)) <= self._score_of.keys():
            raise ValueError("every character of a piece must be a piece itself")

        self._normalize = SentencePieceProcessor(model_proto=serialized).normalize
        self._lengths = np.array([len(piece) for piece in self._pieces])
        self._patterns = (
            np.array(self._pieces).view(np.int32).reshape(len(self._pieces), -1)
        )
        self._relax = (
            self._relax_by_merges
            if trainer.model_type == trainer.BPE
            else self._relax_by_score
        )
        # Direct-mapped cache: each slot holds the tag of the last pair checked, with its compatibility in the low bit.
        self._tried_pairs = array("i", [-1]) * _PAIR_SLOTS
        self._word_ids = WordCache(self._encode_words, memo_bytes)

        self._unknown = trainer.unk_id
        self._byte_ids = {
            int(entry.piece[1:-1], 16): id_
            for id_, entry in enumerate(model.pieces)
            if entry.type == piece_types.BYTE
        }
        surfaces = [piece.replace(_SPACE, " ").encode() for piece in self._pieces]
        surfaces[self._unknown] = trainer.unk_surface.encode()
        for byte, id_ in self._byte_ids.items():
            surfaces[id_] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        strip_leading_space = (
            normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
        )
        self._added_space = np.array(
            [strip_leading_space and piece.startswith(_SPACE) for piece in self._pieces]
        )

    def _survive_merging(self, left: int, right: int) -> bool:
        expected = (
            [self._pieces[right]]
            if left == _NO_PIECE
            else [self._pieces[left], self._pieces[right]]
        )
        parts = list("".join(expected))
        get_score = self._score_of.get
        scores = [get_score(a + b, -inf) for a, b in pairwise(parts)]
        while scores and (best_score := max(scores)) > -inf:
            idx = scores.index(best_score)
            parts[idx] += parts.pop(idx + 1)
            del scores[idx]
            if idx:
                scores[idx - 1] = get_score(parts[idx - 1] + parts[idx], -inf)
            if idx < len(scores):
                scores[idx] = get_score(parts[idx] + parts[idx + 1], -inf)
        return parts == expected

    def _relax_by_merges(self, edges: Edges, text_length: int) -> list[int]:
        best_pieces = [_NO_PIECE] * (text_length + 1)
        pair_cache = self._tried_pairs
        vocab_size = len(self._pieces)
        for start, end, piece in edges:
            if best_pieces[end] == _NO_PIECE:
                tag, slot = divmod(
                    (best_pieces[start] + 1) * vocab_size + piece, _PAIR_SLOTS
                )
                if (entry := pair_cache[slot]) >> 1 != tag:
                    entry = pair_cache[slot] = tag << 1 | self._survive_merging(
                        best_pieces[start], piece
                    )
                if entry & 1:
                    best_pieces[end] = piece
        return best_pieces

    def _relax_by_score(self, edges: Edges, text_length: int) -> list[int]:
        best_pieces = [_NO_PIECE] * (text_length + 1)
        best_scores = [0.0] * (text_length + 1)
        for start, end, piece in edges:
            path_score = best_scores[start] + self._scores[piece]
            if best_pieces[end] == _NO_PIECE or path_score > best_scores[end]:
                best_pieces[end], best_scores[end] = piece, path_score
        return best_pieces

    def _winning_pieces(self, text: str) -> list[int]:
        """Return the last piece in the encoding of each text prefix, or ``_NO_PIECE`` after an unknown character."""
        code_points = _code_points(text)
        starts, pieces = find_all(code_points, self._patterns, self._lengths)
        ends = starts + self._lengths[pieces]
        shared_positions = _map_shared_prefix_positions(code_points)
        order = np.flatnonzero(shared_positions[ends] == ends)
        order = order[np.argsort(ends[order] * len(text) + starts[order])]
        edges = zip(
            *map(
                memoryview,
                (shared_positions[starts[order]], ends[order], pieces[order]),
            )
        )
        return np.array(self._relax(edges, len(text)))[shared_positions].tolist()

    def _encode_joined(self, words: list[str]) -> pa.ListArray:
        text = "".join(_SEPARATOR + word for word in words)
        best_pieces = self._winning_pieces(text)
        lengths = self._lengths.tolist()
        reversed_ids, word_ends, pos = [], [0], len(text)
        while pos:
            if (piece := best_pieces[pos]) != _NO_PIECE:
                reversed_ids.append(piece)
                pos -= lengths[piece]
                continue
            pos -= 1
            if text[pos] == _SEPARATOR:
                word_ends.append(len(reversed_ids))
            elif self._byte_ids:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[pos].encode())
                )
            elif (
                len(reversed_ids) == word_ends[-1] or reversed_ids[-1] != self._unknown
            ):
                reversed_ids.append(self._unknown)
        return list_array(
            len(reversed_ids) - np.array(word_ends[::-1]),
            np.array(reversed_ids[::-1], np.int32),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        chunks = [
            self._encode_joined(chunk.to_pylist())
            for chunk in iter_slices(words.take(order), _BYTES_PER_INDEX)
        ]
        return pa.concat_arrays(chunks).take(np.argsort(order))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(
            [self._normalize(text or "") for text in texts.to_pylist()],
            pa.large_string(),
        )
        words = EncodedWords.cut(normalized, _find_space_run_starts)
        return words.expand(self._word_ids(words.distinct))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        content, starts = flatten_strings(self._surfaces.take(ids))
        offsets = starts[lengths_to_offsets(get_lengths(token_ids))]
        # Control pieces have an empty surface form, so the last piece at a text's offset is its first visible one.
        first_visible = np.searchsorted(starts, offsets[:-1], "right") - 1
        skip_bytes = np.append(self._added_space[ids], False)[first_visible].tolist()
        return pa.array(
            map(
                _decode_utf8, to_binary_array(content, offsets).to_pylist(), skip_bytes
            ),
            pa.string(),
        )

    def encode_and_check(self, texts: pa.Array) -> pa.StructArray:
        # Arrow's allocator retains freed memory, which over many slices exceeds what any single slice needs.
        pa.default_memory_pool().release_unused()
        token_ids = self.encode(texts)
        decoded = pa.concat_arrays(
            [self.decode(chunk) for chunk in iter_slices(token_ids, _IDS_PER_DECODING)]
        )
        is_lossless = pc.equal(decoded, texts.fill_null(""))
        counts = get_lengths(token_ids).astype(np.int64)
        return pa.StructArray.from_arrays(
            [token_ids, counts, is_lossless], ["token_ids", "n_tokens", "is_lossless"]
        )


def _decode_utf8(content: bytes, skip: int) -> str:
    try:
        return content[skip:].decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", content[skip:].decode(errors="surrogateescape"))


def _read_model(model_file: str) -> bytes:
    serialized = Path(model_file).read_bytes()
    # Fail fast on the driver if the model is unsupported, rather than in every task.
    PieceCodec(serialized)
    return serialized


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    text_col: str = "text",
    memo_bytes: int = _CACHE_BYTES,
) -> DataFrame:
    """Encode each full text with a SentencePiece model, adding ``token_ids``, ``n_tokens`` and ``is_lossless``.

    ``is_lossless`` is true if decoding the ids reproduces the text. It is false when the model's normalization changes
    the text or the text contains U+2581, the model's space marker. No BOS or EOS token is added. The model file is read
    on the driver. There is no shuffle, and a task's memory is bounded by its longest text. Each worker caches about
    ``memo_bytes`` of word encodings; a smaller cache is slower but produces the same ids.

    A null or empty text has no tokens and is lossless. Ties between unigram encodings go to the one with the longer
    last piece. Every input row, including duplicates, produces one output row, and empty input produces empty output.
    Other columns pass through, including nulls, unless an output column of the same name overwrites them.
    """
    model = _read_model(model_file)
    result_schema = (
        "struct<token_ids: array<int>, n_tokens: long, is_lossless: boolean>"
    )
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: PieceCodec(model, memo_bytes).encode_and_check
    )
    return with_struct_fields(
        docs, map_slices(sanitize_utf8(text_col), get_encoder, result_schema)
    )


def decode_pieces(
    df: DataFrame, model_file: str, ids_col: str = "token_ids", text_col: str = "text"
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into ``text_col``, overwriting that column if it exists.

    A null or empty list decodes to an empty string. Control tokens are skipped, null or out-of-vocabulary ids decode to
    the model's unknown-token text, and each byte piece that is not part of a valid UTF-8 character becomes U+FFFD.
    Rows and other columns pass through as in :func:`encode_pieces`.
    """
    model = _read_model(model_file)
    return df.withColumn(
        text_col, map_slices(F.col(ids_col), lambda: PieceCodec(model).decode, "string")
    )

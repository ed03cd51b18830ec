"""NumPy and Arrow helpers for vectorized processing of a batch of texts within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the number of bytes per string or elements per list. Nulls have length zero."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def iter_slices(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or elements, never splitting an individual string or list."""
    starts = lengths_to_offsets(get_lengths(values))[:-1]
    boundaries = np.flatnonzero(np.diff(starts // size)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(values)]):
        yield values[start:end]


def iter_batch_slices(
    batch: pa.RecordBatch, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Slice a record batch at the boundaries that :func:`iter_slices` chooses for ``column``."""
    boundaries = accumulate(map(len, iter_slices(batch[column], size)), initial=0)
    return (batch[start:end] for start, end in pairwise(boundaries))


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. This is the inverse of :func:`flatten_strings`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively, using the SplitMix64 output function and constants."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing one mixed term per (position, byte). Deterministic across processes."""
    data, offsets = flatten_strings(strings)
    return splitmix64(
        sum_segments(
            splitmix64(concat_ranges(0, np.diff(offsets)) << 8 | data), offsets
        )
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into a single hash."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows]
    for step in range(1, width):
        combined = splitmix64(combined) + hashes[step : step + n_windows]
    return combined


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``.

    Per-word results are computed once for ``distinct`` and then mapped to each occurrence through ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return EncodedWords(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    @staticmethod
    def from_lists(lists: pa.ListArray) -> EncodedWords:
        """Encode one list of strings per text. Empty strings are dropped, and a null list has no words."""
        words = lists.flatten()
        is_word = get_lengths(words) > 0
        return EncodedWords.of(
            words.filter(is_word),
            lengths_to_offsets(is_word)[lengths_to_offsets(get_lengths(lists))],
        )

    @staticmethod
    def split(texts: pa.Array) -> EncodedWords:
        """Split texts into words on ASCII whitespace."""
        return EncodedWords.from_lists(pc.ascii_split_whitespace(texts))

    @staticmethod
    def cut(
        texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
    ) -> EncodedWords:
        """Split texts losslessly before each position that ``find_boundaries`` returns for their concatenated bytes."""
        data, offsets = flatten_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_boundaries(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return EncodedWords.of(
            to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def expand(self, per_word_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text's words in order."""
        gathered = per_word_lists.take(self.codes)
        return list_array(
            lengths_to_offsets(get_lengths(gathered))[self.offsets], gathered.flatten()
        )

    def padded(
        self, values: np.ndarray, gap: int, pad_value: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-word values with ``gap`` padding values after each text, and each text's start offset."""
        starts = self.offsets + gap * np.arange(len(self.offsets))
        padded_values = np.full(starts[-1], pad_value, values.dtype)
        padded_values[concat_ranges(starts[:-1], self.counts)] = values
        return padded_values, starts[:-1]


class WordCache:
    """Caches the results of an expensive function per distinct word. The cache is cleared once it exceeds ``max_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._results = self._compute(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._forget()
        # This argument order builds the hash table from the few requested words rather than from the whole cache.
        request_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            request_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._results.take(cache_indices)

"""Deletion neighbourhoods and bounded edit distance, for lines given as lists of symbols.

Two lines within k edits of each other become equal when at most k symbols are deleted from each (Bocek et al., "Fast
Similarity Search in Large Dictionaries", 2007). Each deletion leaves a gap at some position in the variant. A gap that
both lines have at the same position is one substitution and any other gap is one insertion, so the edit count via a
shared variant is the size of the union of the two lines' gaps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, combinations

import numpy as np
import pyarrow as pa

from changescope.llm.arrays import EncodedWords, hash_strings, list_array, splitmix64

# Approximate number of variants generated per batch, regardless of line length.
_VARIANTS_PER_BATCH = 1 << 17


def _hash_variants(prefix_sums: np.ndarray, deletions: np.ndarray) -> np.ndarray:
    """Return variant hashes, with one row per line and one column per combination of deleted positions.

    A hash is the sum of one term per symbol and position. ``prefix_sums[j]`` holds the prefix sums of the terms with
    all symbols shifted left by j, which is their position after j deletions.
    """
    keys = np.repeat(prefix_sums[deletions.shape[1]][:, -1:], len(deletions), axis=1)
    for shift, positions in enumerate(deletions.T):
        keys += (
            prefix_sums[shift][:, positions] - prefix_sums[shift + 1][:, positions + 1]
        )
    return keys


def _encode_gaps(deletions: np.ndarray, max_edits: int) -> np.ndarray:
    """Encode gaps by their position in the variant, giving distinct codes to gaps at the same position."""
    gap_positions = deletions - np.arange(deletions.shape[1])
    gap_ranks = np.tril(gap_positions[:, :, None] == gap_positions[:, None, :], -1).sum(
        axis=2
    )
    return (gap_positions * max_edits + gap_ranks).astype(np.int32)


def generate_deletion_variants(
    lines: pa.ListArray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.ListArray]]:
    """Yield batches of ``(line index, key, gaps)``, with one entry per way to delete up to ``max_edits`` symbols."""
    symbols = EncodedWords.from_lists(lines)
    hashes = hash_strings(symbols.distinct)[symbols.codes]
    lengths = symbols.counts
    for length in np.unique(lengths).tolist():
        positions = np.arange(length)
        same_length_indices = np.flatnonzero(lengths == length)
        for line_indices in map(
            np.array,
            batched(
                same_length_indices,
                _VARIANTS_PER_BATCH // (length + 1) ** max_edits + 1,
            ),
        ):
            position_hashes = splitmix64(
                positions - np.arange(max_edits + 1)[:, None, None]
            )
            terms = splitmix64(
                hashes[symbols.offsets[line_indices, None] + positions]
                + position_hashes
            )
            prefix_sums = np.pad(np.cumsum(terms, axis=2), [(0, 0), (0, 0), (1, 0)])
            for num_deletions in range(max_edits + 1):
                for deletion_batch in batched(
                    combinations(range(length), num_deletions), _VARIANTS_PER_BATCH
                ):
                    deletions = np.array(deletion_batch, np.int64)
                    keys = (
                        _hash_variants(prefix_sums, deletions)
                        .reshape(-1)
                        .view(np.int64)
                    )
                    gaps = np.tile(
                        _encode_gaps(deletions, max_edits).reshape(-1),
                        len(line_indices),
                    )
                    yield np.repeat(
                        line_indices, len(deletion_batch)
                    ), keys, list_array(np.arange(len(keys) + 1) * num_deletions, gaps)


def is_within_edit_distance(a: Sequence[str], b: Sequence[str], max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two lines is at most ``max_edits``."""
    if abs(len(a) - len(b)) > max_edits or max_edits == 0:
        return a == b
    first_diff = next(
        (i for i, (left, right) in enumerate(zip(a, b)) if left != right), None
    )
    skips = (1, 1), (1, 0), (0, 1)
    return first_diff is None or any(
        is_within_edit_distance(
            a[first_diff + skip_a :], b[first_diff + skip_b :], max_edits - 1
        )
        for skip_a, skip_b in skips
    )

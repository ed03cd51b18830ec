"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from changescope.llm.arrays import (
    EncodedWords,
    hash_strings,
    hash_windows,
    list_array,
    splitmix64,
    lengths_to_offsets,
)

_SHINGLES_PER_PASS = 512


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text produces a single shingle.
        min_percent: Minimum Jaccard similarity for two sets to match, in percent.
        bands: Number of LSH bands. With the defaults, 5 in a million pairs at exactly 75% share no band, and 5 in a
            hundred million at 80%.
        band_rows: MinHash values per band.
        max_miss: Maximum false negative rate of the signature agreement filter for a pair at ``min_percent``.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    max_miss: float = 1e-7

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "min_percent must lie between 1 and 100, and the sizes must be positive"
            )

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def min_agreements(self) -> int:
        """Minimum number of MinHash values two signatures must share, derived from the binomial CDF."""
        n = self.n_hashes
        similarity = self.min_percent / 100
        pmf = (
            comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n + 1)
        )
        return sum(cdf <= self.max_miss for cdf in accumulate(pmf))

    @cached_property
    def _coefficients(self) -> np.ndarray:
        return splitmix64(np.arange(2 * self.n_hashes)).reshape(2, -1, 1) | np.uint64(1)

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes. Lowercases A-Z; splits on ASCII whitespace."""
        words = EncodedWords.split(pc.ascii_lower(texts))
        width = self.shingle_words
        word_hashes, starts = words.padded(
            hash_strings(words.distinct)[words.codes], gap=width - 1
        )
        shingle_hashes = hash_windows(word_hashes, width)
        for start, count in zip(starts.tolist(), words.counts.tolist()):
            shingles = np.sort(
                shingle_hashes[start : start + max(count - width + 1, min(count, 1))]
            )
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def _signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a MinHash signature with universal multiply-add-shift hashing, keeping each value's lowest 16 bits.

        Truncation preserves matches, so no candidate is lost, and rarely adds collisions (Li and König, "b-Bit Minwise
        Hashing", 2010).
        """
        multipliers, increments = self._coefficients
        min_hashes = np.full(self.n_hashes, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_PASS):
            hashed = multipliers * shingles[start : start + _SHINGLES_PER_PASS]
            hashed += increments
            np.minimum(min_hashes, hashed.min(axis=1), out=min_hashes)
        return (min_hashes >> np.uint64(32)).astype(np.int16)

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set ``size``, ``fingerprint`` (null for the empty set) and ``signature``."""
        shingle_sets = list(self._sets(texts))
        min_hashes = np.array(
            [self._signature(shingles) for shingles in shingle_sets], np.int16
        ).reshape(-1)
        signatures = list_array(
            np.arange(len(shingle_sets) + 1) * self.n_hashes, min_hashes
        )
        fields = [
            pa.array(map(len, shingle_sets), pa.int64()),
            _compute_fingerprints(shingle_sets),
            signatures,
        ]
        return pa.StructArray.from_arrays(fields, ["size", "fingerprint", "signature"])

    def full_sets(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``fingerprint`` and full set of ``shingles``."""
        shingle_sets = list(self._sets(texts))
        flat_shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets]).view(
            np.int64
        )
        shingles = list_array(
            lengths_to_offsets(np.fromiter(map(len, shingle_sets), np.int64)),
            flat_shingles,
        )
        return pa.StructArray.from_arrays(
            [_compute_fingerprints(shingle_sets), shingles], ["fingerprint", "shingles"]
        )


def _compute_fingerprints(shingle_sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ],
        pa.binary(),
    )

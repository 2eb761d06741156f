"""Shingling, MinHash signatures and the similarity checks that run within a task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from clickrank.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    split_by_offsets,
    split_words,
)
from clickrank.settings import SEED, validate_positive

# Hash shingles in chunks of this size so the matrix of hashes fits in the CPU cache.
_SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures and locality-sensitive hashing (LSH) parameters for a similarity threshold.

    Two texts match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least
    `threshold_percent`. The LSH bands and the signature filter are derived from that threshold: each
    has a false negative rate of at most `miss_rate` for pairs exactly at the threshold, and a much
    lower rate for more similar pairs.
    """

    threshold_percent: int = 80
    shingle_words: int = 5
    hashes: int = 256
    miss_rate: float = 1e-5
    seed: int = SEED

    def __post_init__(self) -> None:
        validate_positive(shingle_words=self.shingle_words, hashes=self.hashes)
        if not 0 < self.threshold_percent <= 100:
            raise ValueError(
                f"the threshold must be 1 to 100%, got {self.threshold_percent}"
            )
        if self.missed_by_bands(1) > self.miss_rate:
            raise ValueError(
                f"{self.hashes} hashes cannot keep misses below {self.miss_rate}"
            )

    def missed_by_bands(self, band_size: int) -> float:
        """Return the probability that a pair at the threshold shares no band of `band_size` rows."""
        return (1 - (self.threshold_percent / 100) ** band_size) ** (
            self.hashes // band_size
        )

    @cached_property
    def rows(self) -> int:
        """Rows per band: the largest value that `miss_rate` allows, to minimize candidate pairs."""
        band_sizes = range(1, self.hashes + 1)
        return max(
            size for size in band_sizes if self.missed_by_bands(size) <= self.miss_rate
        )

    @property
    def bands(self) -> int:
        """The number of bands."""
        return self.hashes // self.rows

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values required for an exact Jaccard check."""
        threshold = self.threshold_percent / 100
        n = self.hashes
        if threshold == 1:
            return n
        log_pmf = (
            math.log(math.comb(n, k))
            + k * math.log(threshold)
            + (n - k) * math.log1p(-threshold)
            for k in range(n)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(map(math.exp, log_pmf)))

    @cached_property
    def _odd_numbers(self) -> list[np.ndarray]:
        """Random odd coefficients: hash multipliers, hash offsets and a weight per shingle position."""
        random_values = np.random.PCG64(self.seed).random_raw(
            2 * self.hashes + self.shingle_words
        )
        return np.split(random_values | np.uint64(1), [self.hashes, 2 * self.hashes])

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after lowercasing A-Z.

        A text with fewer than `shingle_words` words yields one shingle, or none if it has no words.
        """
        words = split_words(texts, lower=True)
        weights, shingle_sets = self._odd_numbers[2], []
        word_hashes = hash_strings(words.distinct).view(np.uint64)[words.slots]
        for hashes in split_by_offsets(word_hashes, words.offsets):
            if len(hashes):
                hashes = np.sort(np.correlate(hashes, weights[: len(hashes)]))
                hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
            shingle_sets.append(hashes)
        return shingle_sets

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature of a shingle set, keeping the low 16 bits of each minimum.

        Each hash is the upper 32 bits of (a * x + b) mod 2^64, a universal family for 32-bit x.
        """
        multipliers, offsets, _ = self._odd_numbers
        min_hashes = np.full(self.hashes, np.iinfo(np.uint64).max)
        keys = (shingles >> np.uint64(32))[:, None]
        for start in range(0, len(keys), _SHINGLES_PER_STEP):
            hashes = keys[start : start + _SHINGLES_PER_STEP] * multipliers
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return (min_hashes >> np.uint64(32)).astype("<u2").tobytes()

    def plausible(
        self, signature: np.ndarray, candidates: np.ndarray, band: int
    ) -> np.ndarray:
        """Return the indices of `candidates` matching `signature` in at least `least_agreement` values.

        Candidates that collide in a band before `band` are excluded, so each pair is checked only in
        the first band it shares.
        """
        matches = candidates == signature
        indices = np.flatnonzero(matches.sum(axis=1) >= self.least_agreement)
        earlier_matches = matches[indices, : band * self.rows].reshape(
            len(indices), band, self.rows
        )
        return indices[~earlier_matches.all(axis=2).any(axis=1)]

    def similar(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Return whether each left-right pair meets the Jaccard threshold. Sets must be non-empty."""
        right_sizes = np.array([len(shingles) for shingles in right])
        distinct, codes = np.unique(np.concatenate(right), return_inverse=True)
        starts = lengths_to_offsets(right_sizes)[:-1]
        matches = []
        for shingles in left:
            positions = np.minimum(
                np.searchsorted(distinct, shingles), len(distinct) - 1
            )
            in_left = np.zeros(len(distinct), np.int32)
            in_left[positions[distinct[positions] == shingles]] = 1
            intersection = np.add.reduceat(
                in_left[codes], starts, dtype=np.int32
            ).astype(np.int64)
            union = len(shingles) + right_sizes - intersection
            matches.append(100 * intersection >= self.threshold_percent * union)
        return np.array(matches)

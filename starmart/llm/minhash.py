"""Shingle sets and their b-bit MinHash sketches, based on Li and König, "b-Bit Minwise Hashing" (2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import Ragged, mix64
from starmart.llm.words import ngrams, whitespace_words

# Prune a candidate pair if its estimated similarity is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash sketch parameters and the Jaccard similarity threshold for near-duplicate detection.

    With the defaults, the false negative rate is about one in a million at the threshold, and less than
    one in 500 million at 80% similarity. A lower threshold requires fewer ``band_rows``.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    permutations: int = 256
    band_rows: int = 5
    kept_bits: int = 2

    def __post_init__(self) -> None:
        if self.permutations % 64:
            raise ValueError(
                "signatures are packed in 64-bit words, so permutations must be a multiple of 64"
            )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text."""
        shingles = ngrams(whitespace_words(texts), self.shingle_words)
        for row in shingles:
            row.sort()
        is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
        is_first_occurrence[shingles.offsets[:-1][shingles.lengths > 0]] = True
        return shingles.filter(is_first_occurrence)

    def minima(self, sets: Ragged) -> np.ndarray:
        """Return each set's minimum hash under each permutation, rehashed so that its low bits are uniform."""
        seeds = mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        odd_shingles = sets.values.astype(np.uint32) | np.uint32(1)
        non_empty = sets.lengths > 0
        starts = sets.offsets[:-1][non_empty]
        permuted = np.empty_like(odd_shingles)
        minima = np.zeros((len(sets), self.permutations), np.uint64)
        for column, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
            minima[non_empty, column] = np.minimum.reduceat(
                np.multiply(odd_shingles, multiplier, out=permuted), starts
            )
        return mix64(minima + seeds)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band. Sets share a bucket if all minima in the band match."""
        num_bands = self.permutations // self.band_rows
        return (
            minima[:, : num_bands * self.band_rows]
            .reshape(-1, num_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words, ordered by bit plane."""
        planes = [
            (minima >> np.uint64(bit)).astype(np.uint8) & 1
            for bit in range(self.kept_bits)
        ]
        return np.packbits(np.hstack(planes), axis=1).view(np.uint64)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of every left-right signature pair, correcting for random collisions."""
        words_per_plane = self.permutations // 64
        mismatches = np.zeros((len(left), len(right)), np.int32)
        for word in range(words_per_plane):
            planes = (
                left.T[word::words_per_plane, :, None]
                ^ right.T[word::words_per_plane, None, :]
            )
            mismatches += np.bitwise_count(np.bitwise_or.reduce(planes))
        return 1 - mismatches / (self.permutations * (1 - 0.5**self.kept_bits))

    def may_be_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        collision_prob = 0.5**self.kept_bits
        threshold = self.threshold_percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        standard_error = math.sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - collision_prob)
        return (
            self.estimates(left, right) >= threshold - _STANDARD_ERRORS * standard_error
        )

    def is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two non-empty shingle sets meets the threshold."""
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.threshold_percent * (
            len(left) + len(right) - intersection_size
        )

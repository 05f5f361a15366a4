"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion (Moffat, 1990).

The alphabet is the 256 byte values plus a boundary symbol that marks the start and end of a text. A
*path* through the context trie is an n-gram packed into an integer with nine bits per symbol: the
predicted symbol in the lowest bits, and progressively older context in the higher bits. Masking off the
oldest symbol gives the parent context.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import Ragged

BOUNDARY = 256
SYMBOLS = 257
SYMBOL_BITS = 9


def path_mask(order: int) -> int:
    """Return the bitmask covering a symbol and the ``order`` symbols before it."""
    return (1 << SYMBOL_BITS * (order + 1)) - 1


def paths_of(order: int, texts: pa.Array) -> Ragged:
    """Return the paths for each text's UTF-8 bytes and end boundary. Null text is treated as empty."""
    text_bytes = Ragged.of_bytes(texts)
    symbols = text_bytes.with_values(text_bytes.values.astype(np.int16)).ending_with(
        BOUNDARY
    )
    padded = np.concatenate([np.full(order, BOUNDARY), symbols.values])
    paths = np.zeros(len(symbols.values), np.int64)
    for offset in range(order + 1):
        paths <<= SYMBOL_BITS
        paths |= padded[offset : offset + len(paths)]
    # Truncate contexts at the boundary symbol so that they don't extend into the previous text.
    for position in range(order):
        paths[symbols.offsets[:-1][symbols.lengths > position] + position] &= path_mask(
            position + 1
        )
    return symbols.with_values(paths)


@dataclass(frozen=True)
class _Tally:
    """Lookup table of sums by key. Missing keys return 0."""

    keys: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "_Tally":
        unique_keys, index = np.unique(keys, return_inverse=True)
        return cls(
            np.append(unique_keys, np.iinfo(np.int64).max),
            np.bincount(index, values, len(unique_keys) + 1),
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        index = self.keys.searchsorted(keys)
        return np.where(self.keys[index] == keys, self.sums[index], 0.0)


@dataclass(frozen=True)
class Level:
    """Trie statistics for one order. ``counts`` is keyed by path, and the other fields by context.

    ``kinds`` is the number of distinct symbols seen in a context. ``excluded`` is the total count of those
    symbols in the parent context, which is subtracted from the parent's total after an escape.
    """

    counts: _Tally
    totals: _Tally
    kinds: _Tally
    excluded: _Tally


def extend_levels(
    levels: Sequence[Level], paths: np.ndarray, counts: np.ndarray, order: int
) -> list[Level]:
    """Add levels up to ``order`` from path counts. ``paths`` must include every path of each new context."""
    levels = list(levels)
    for depth in range(len(levels), order + 1):
        nodes = _Tally.of(paths & path_mask(depth), counts)
        path, count = nodes.keys[:-1], nodes.sums[:-1]
        parent_count = (
            levels[-1].counts[path & path_mask(depth - 1)]
            if levels
            else np.ones(len(path))
        )
        by_context = (
            _Tally.of(path >> SYMBOL_BITS, values)
            for values in (count, np.ones(len(path)), parent_count)
        )
        levels.append(Level(nodes, *by_context))
    return levels


def log10_probabilities(levels: Sequence[Level], paths: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each path's predicted symbol.

    Back off from the longest context until one contains the symbol, excluding symbols seen at higher orders.
    """
    probability = np.ones(len(paths))
    unseen = np.ones(len(paths), bool)
    excluded_count = excluded_distinct = np.zeros(len(paths))
    for depth, level in reversed(list(enumerate(levels))):
        path = paths & path_mask(depth)
        context = path >> SYMBOL_BITS
        count = level.counts[path]
        context_distinct = level.kinds[context]
        total = level.totals[context] - excluded_count
        n_distinct = context_distinct - excluded_distinct
        is_coded = unseen & (n_distinct > 0)
        probability[is_coded] *= (
            np.where(count > 0, count, n_distinct)[is_coded]
            / (total + n_distinct)[is_coded]
        )
        unseen &= count == 0
        excluded_count = level.excluded[context]
        excluded_distinct = context_distinct
    probability[unseen] /= (SYMBOLS - excluded_distinct)[unseen]
    return np.log10(probability)

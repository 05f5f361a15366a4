"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import Ragged, concat_ranges, mix64

SPACE = 0x20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte translation tables that map every delimiter to a space.
_SPLIT_AT_WHITESPACE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
)


def whitespace_words(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word. Null text produces no words."""
    return _hash_words(texts, _SPLIT_AT_WHITESPACE)


def normalized_words(texts: pa.Array) -> Ragged:
    """Lowercase all letters, split on ASCII whitespace and punctuation, and hash each word."""
    return _hash_words(pc.utf8_lower(texts), _SPLIT_AT_PUNCTUATION)


def _hash_words(texts: pa.Array, translation_table: bytes) -> Ragged:
    rows = Ragged.of_bytes(texts).ending_with(SPACE)
    data = rows.values.tobytes().translate(translation_table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]

    # Read each word in 8-byte chunks. The word's hash is the sum of its chunk hashes.
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(chunk_counts) << 3
    chunk_sizes = np.minimum(np.repeat(lengths, chunk_counts) - chunk_offsets, 8)
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ]
    chunks <<= (64 - 8 * chunk_sizes).view(np.uint64)
    chunk_hashes = mix64(
        chunks + (chunk_offsets + chunk_sizes).view(np.uint64) * _ODD_MULTIPLIER
    )
    word_hashes = np.diff(
        np.cumsum(chunk_hashes)[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
    )
    return Ragged(word_hashes, starts.searchsorted(rows.offsets))


def ngrams(words: Ragged, size: int) -> Ragged:
    """Hash each n-gram of ``size`` words, in order. A non-empty row with fewer words produces a single n-gram."""
    lengths = words.lengths
    position = concat_ranges(lengths)
    remaining = np.repeat(lengths, lengths) - position
    padded = np.concatenate([words.values, np.zeros(size, np.uint64)])
    hashes = words.values
    for offset in range(1, size):
        hashes = hashes * _ODD_MULTIPLIER + padded[offset : offset + len(hashes)] * (
            remaining > offset
        )
    return words.with_values(mix64(hashes)).filter(
        (remaining >= size) | (position == 0)
    )

"""Fixed-size, single-hash Bloom filters over a table's keys.

Pre-filtering avoids shuffling most rows. There are no false negatives, and the filter size is independent
of the table: a larger table only raises the false positive rate.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Sized so that each representation (broadcast table or array) takes at most about 8 MiB.
_JOINED_BITS = 1 << 24
_ARRAY_BITS = 1 << 26


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``other_df`` and rows whose key definitely is not."""
    bit_idx = pmod(xxhash64(key), lit(_JOINED_BITS))
    joined = df.withColumn("_word", shiftright(bit_idx, 6)).join(
        broadcast(_bitmap_words(other_df, bit_idx)), "_word", "left"
    )
    is_set = zeroifnull("_bits").bitwiseAND(_bit_mask(bit_idx)) != 0
    return joined.filter(is_set).select(df.columns), joined.filter(~is_set).select(
        df.columns
    )


def broadcast_bloom_filter(df: DataFrame, hash_col: str) -> Broadcast:
    """Build a Bloom filter from a column of 64-bit hashes and broadcast it for :func:`might_contain`."""
    words = _bitmap_words(df, pmod(hash_col, lit(_ARRAY_BITS))).toArrow()
    bitmap = np.zeros(_ARRAY_BITS >> 6, np.int64)
    bitmap[words["_word"].to_numpy()] = words["_bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitmap)


def might_contain(bloom_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    return (
        bloom_filter.value[(hashes & (_ARRAY_BITS - 1)) >> 6] >> (hashes & 63) & 1
    ).astype(bool)


def _bitmap_words(df: DataFrame, bit_idx: Column) -> DataFrame:
    return df.groupBy(shiftright(bit_idx, 6).alias("_word")).agg(
        bit_or(_bit_mask(bit_idx)).alias("_bits")
    )


def _bit_mask(bit_idx: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), (bit_idx % 64).cast("int"))

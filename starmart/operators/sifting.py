"""Prefilter a wide table to the few rows a join needs, without shuffling the rest."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starmart.functions.columns import quoted

# Bloom filter size in 64-bit words. This caps the number of broadcast rows regardless of the key count.
_FILTER_WORDS = 1 << 19


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter on the keys of ``other``.

    Null keys are treated as equal. The possible matches can include false positives, so an exact join must follow.
    """
    if any(_column_type(rows, key) != _column_type(other, key) for key in keys):
        return rows, rows.limit(0)
    key_hash = xxhash64(*map(quoted, keys))
    word_index = pmod(shiftright(key_hash, 18), lit(_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("bigint"), p) for p in bit_positions),
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).drop("_word", "_bits"), joined.filter(
        ~may_match
    ).drop("_word", "_bits")


def should_skip_prefilter(ids: DataFrame) -> bool:
    """Return whether there are too few IDs for :func:`prefilter_by_keys` to help. Triggers a count.

    With few IDs the Bloom filter needs nearly one row per ID, so it saves nothing.
    """
    return ids.count() <= _FILTER_WORDS // 2


def checksums(columns: Sequence[str]) -> dict[str, Column]:
    """Return two independent hashes of the given atomic-type columns, 96 bits in total.

    Spark's hash functions skip nulls, so null indicators are hashed along with the values.
    """
    values = [col(quoted(name)) for name in columns]
    hash_inputs = [*values, *(value.isNull() for value in values)]
    return {"_checksum": xxhash64(*hash_inputs), "_countercheck": F.hash(*hash_inputs)}


def _column_type(rows: DataFrame, column: str) -> str:
    return rows.select(quoted(column)).dtypes[0][1]

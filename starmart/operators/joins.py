"""Equi-joins for skewed or differently sized inputs. Each returns the same rows as the equivalent plain join."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from starmart.functions.columns import quoted
from starmart.operators.salting import NO_SALT, Salting

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16
_BYTES_PER_JSON_BYTE = 4


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on ``keys`` between two aliased DataFrames."""
    conditions = (
        col(f"{left_alias}.{quoted(key)}").eqNullSafe(
            col(f"{right_alias}.{quoted(key)}")
        )
        for key in keys
    )
    return reduce(and_, conditions)


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other``, treating null keys as equal."""
    return df.alias("kept").join(
        other.alias("other"),
        null_safe_join_condition("kept", "other", keys),
        "left_semi",
    )


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key doesn't exist in ``other``, treating null keys as equal."""
    return df.alias("kept").join(
        other.alias("other"),
        null_safe_join_condition("kept", "other", keys),
        "left_anti",
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str,
    left_salting: Salting,
    right_salting: Salting = NO_SALT,
) -> DataFrame:
    """Perform an inner or left join, salting each side's hot keys across multiple tasks.

    Each row is assigned one of its own side's salt buckets and replicated to all of the other side's, so
    every matching pair joins exactly once. Salting applies to the first column of ``on``, and
    ``right_salting`` may only list keys that exist in ``right``.

    Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle,
    which rules out the common lookup against a table that was just deduplicated on the join key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join must be 'inner' or 'left', not {how!r}")
    on = [on] if isinstance(on, str) else list(on)
    key = on[0]
    if right_salting.default > 1 or (right_salting and len(on) > 1):
        raise ValueError(
            "the right side can be salted only on named values of a single join column"
        )
    right = right.filter(col(key).isNotNull())
    right_salting = Salting(
        {
            value: buckets
            for value, buckets in right_salting.hot.items()
            if value is not None
        }
    )
    if left_salting:
        left = left.withColumn("_left_bucket", left_salting.one_bucket(left, key))
        right = right.withColumn("_left_bucket", left_salting.every_bucket(key))
        on.append("_left_bucket")
    if right_salting:
        left = left.withColumn("_right_bucket", right_salting.every_bucket(key))
        right = right.withColumns(
            {"_right_bucket": right_salting.one_bucket(right, key), "_met": lit(True)}
        )
        on.append("_right_bucket")
    joined = left.join(right, on, how)
    if right_salting and how == "left":
        # Drop left rows replicated to an empty salt bucket: their matches are in other buckets.
        joined = joined.filter(
            col("_met").isNotNull() | (right_salting.width(key) == 1)
        )
    return joined.drop("_left_bucket", "_right_bucket", "_met")


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two large tables, sampling both to detect and salt their hot keys."""
    return salted_join(
        left, right, key, how, Salting.measure(left, key), Salting.measure(right, key)
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size, erring on the high side.

    The planner's own estimate is based on compressed file sizes, which can be 100 times smaller.
    """
    size = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        value = col(quoted(field.name))
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(value))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size += zeroifnull(octet_length(to_json(value))) * _BYTES_PER_JSON_BYTE
    return size


def fits_broadcast(*dfs: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the DataFrames together are small enough to broadcast. Scans each of them once.

    The session's auto-broadcast threshold is also enforced, because a broadcast hint would override it.
    """
    session_limit = (
        dfs[0]
        .sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if session_limit < 0:
        return False
    sizes = reduce(
        DataFrame.union,
        (df.select(_estimate_row_bytes(df).alias("bytes")) for df in dfs),
    )
    return (sizes.agg(F.sum("bytes")).first()[0] or 0) <= min(
        limit_bytes, session_limit
    )


def join_small_right(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Perform an inner or left join, broadcasting ``small`` or falling back to salting if it exceeds the limit."""
    if how not in ("inner", "left"):
        raise ValueError(f"a {how!r} join can't broadcast its right side")
    if fits_broadcast(small, limit_bytes=limit_bytes):
        return large.join(broadcast(small), key, how)
    return skew_join(large, small.hint("shuffle_merge"), key, how)


def join_small_left(
    small: DataFrame,
    large: DataFrame,
    key: str,
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Perform an inner or right join, broadcasting ``small`` or falling back to salting if it exceeds the limit."""
    if how not in ("inner", "right"):
        raise ValueError(f"a {how!r} join can't broadcast its left side")
    swapped_how = "left" if how == "right" else how
    joined = join_small_right(
        large.alias("large"), small.alias("small"), key, swapped_how, limit_bytes
    )
    sides = (("small", small), ("large", large))
    return joined.select(
        key,
        *(
            f"{alias}.{quoted(c)}"
            for alias, df in sides
            for c in df.columns
            if c != key
        ),
    )

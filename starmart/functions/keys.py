"""Deterministic surrogate keys. Each depends only on its natural key, so it is stable across loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    length,
    lit,
    month,
    sha2,
    year,
)

from starmart.functions.columns import ColumnOrName, quoted, to_column

_PENDING = "starmart.pending_key"


def hash_key(value: ColumnOrName) -> Column:
    """Return the lowercase hex SHA-256 of ``value`` cast to a string, or null for null input."""
    return sha2(to_column(value).cast("string"), 256)


def pending_key(value: ColumnOrName, name: str) -> Column:
    """Alias ``value`` as ``name`` and defer its :func:`hash_key`, which is much longer and does not compress.

    Table writes hash it after the final shuffle. The marker is column metadata, so apply this in the final select.
    """
    return to_column(value).alias(name, metadata={_PENDING: True})


def pending_keys(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if _PENDING in field.metadata]


def with_hashed_keys(df: DataFrame) -> DataFrame:
    """Replace each :func:`pending_key` column with its hash."""
    hashes = {name: hash_key(quoted(name)) for name in pending_keys(df)}
    return df.withColumns(hashes) if hashes else df


def composite_key(*values: ColumnOrName) -> Column:
    """Build a non-null SHA-256 key from values of any atomic type.

    Values are encoded as ``<length>:<text>`` and nulls as ``-``, so every combination has a unique
    encoding. Joining with a separator would make ``(null, 'a')`` collide with ``('a', null)``.
    """
    if not values:
        raise ValueError("composite_key needs at least one value")
    string_cols = [to_column(value).cast("string") for value in values]
    encoded = [concat(length(col).cast("string"), lit(":"), col) for col in string_cols]
    return sha2(concat(*(coalesce(part, lit("-")) for part in encoded)), 256)


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)

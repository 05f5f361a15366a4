"""Feature expressions shared across models."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    lower,
    nullif,
    regexp_replace,
)

from starmart.functions.columns import ColumnOrName, to_column

MISSING = "(missing)"


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase a string and strip non-alphanumeric characters, returning null if the result is empty."""
    return nullif(regexp_replace(lower(text), r"[^\p{L}\p{N}]+", ""), lit(""))


def to_category_label(value: ColumnOrName) -> Column:
    """Normalize an id or manually entered code to a non-null category label."""
    return coalesce(normalize_text(to_column(value).cast("string")), lit(MISSING))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a number between ``low`` and ``high``. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))

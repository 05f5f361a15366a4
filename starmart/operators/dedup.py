"""Deterministic deduplication: the retained row never depends on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starmart.functions.columns import quoted

RECORDED_AT = "recorded_at"


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the maximum row per key, treating null keys as equal.

    Rows are compared by ``order_by``, then by the remaining columns from left to right. Nulls sort
    lowest and strings sort by code point. Partial aggregation reduces each key to one row per input
    partition before the shuffle, so hot keys don't cause skew. Spark uses a sort-based aggregate, which
    is fastest when the highest-cardinality key comes first.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    if not sort_cols:
        return df.distinct()
    max_rows = df.groupBy(*map(quoted, keys)).agg(
        F.max(struct(*map(quoted, sort_cols))).alias("_winner")
    )
    return max_rows.select(
        *(
            col("_winner")[name].alias(name) if name in sort_cols else quoted(name)
            for name in df.columns
        )
    )


def deduplicate_latest(
    df: DataFrame, *keys: str, version: str = RECORDED_AT
) -> DataFrame:
    """Keep the latest version of each key. On ties, or without a version column, keep the maximum row."""
    return deduplicate_by_max(df, keys, [version] if version in df.columns else [])

"""Exact medians for groups of any size. Spark's ``median`` buffers a whole group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, signum, sqrt, when

from starmart.operators.joins import null_safe_join_condition


def median_bounds(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``value_count``, ``lower_middle`` and ``upper_middle`` for each group's non-null values.

    ``column`` must be an integer or decimal column. Value frequencies are counted first, then binned
    by the square root of the unscaled value. One window over a group's bins finds those containing the
    median positions, and another ranks the values within a bin. Each window partition therefore has
    roughly sqrt(value range) rows, a few thousand for pay in cents, regardless of the group size.
    """
    unscaled = col(column).cast("double") * 10 ** getattr(
        df.schema[column].dataType, "scale", 0
    )
    bin_keys = [*keys, "_band"]
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", floor(signum(unscaled) * sqrt(F.abs(unscaled))))
    )

    window = Window.partitionBy(*keys)
    bins = (
        counts.groupBy(*bin_keys)
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "value_count": F.sum("_rows").over(window),
                "_before": _preceding_row_count(window.orderBy("_band")),
            }
        )
    )
    contains_lower = _contains_position(expr("(value_count + 1) DIV 2"))
    contains_upper = _contains_position(expr("value_count DIV 2 + 1"))
    median_bins = bins.filter(contains_lower | contains_upper)

    return (
        counts.alias("counts")
        .join(
            median_bins.alias("bands"),
            null_safe_join_condition("counts", "bands", bin_keys),
        )
        .select("counts.*", "bands.value_count", "bands._before")
        .withColumn(
            "_before",
            col("_before")
            + _preceding_row_count(Window.partitionBy(*bin_keys).orderBy(column)),
        )
        .groupBy(*keys)
        .agg(
            F.max("value_count").alias("value_count"),
            F.max(when(contains_lower, col(column))).alias("lower_middle"),
            F.max(when(contains_upper, col(column))).alias("upper_middle"),
        )
    )


def _preceding_row_count(window) -> Column:
    return F.sum("_rows").over(window) - col("_rows")


def _contains_position(position: Column) -> Column:
    return position.between(col("_before") + 1, col("_before") + col("_rows"))

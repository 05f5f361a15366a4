"""Merge dates and date ranges into contiguous intervals (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff


def merge_intervals(
    df: DataFrame, key: str, start: str, end: str, *aggs: Column, max_step: int = 1
) -> DataFrame:
    """Return one row per key and merged interval, with ``first_day``, ``last_day`` and the ``aggs`` aggregates.

    A range extends the current interval if it starts at most ``max_step`` days after that interval's end.
    Pre-aggregate ``df`` to a few rows per key and day, so the number of days bounds each task's per-key sort.
    """
    window = Window.partitionBy(key).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = df.withColumn("_opens_run", datediff(start, previous_max_end) > max_step)
    interval_id = count_if("_opens_run").over(window)
    return (
        flagged.withColumn("_run", interval_id)
        .groupBy(key, "_run")
        .agg(F.min(start).alias("first_day"), F.max(end).alias("last_day"), *aggs)
        .drop("_run")
    )

"""Shuffle partition sizing based on row counts.

Spark sizes tasks by compressed bytes. Rows of IDs and dates take ten times as much memory in a hash table or sort,
so a default-sized task can need gigabytes.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.columns import quoted
from starmart.functions.keys import pending_keys

ROWS_PER_TASK = 1_000_000

_WRITE_TASKS = "starmart.write_tasks"


def estimate_task_count(rows: DataFrame, max_rows: int | None = None) -> int | None:
    """Return the number of tasks needed, or None if one is enough. Triggers a count unless ``max_rows`` is given."""
    task_count = ceil((rows.count() if max_rows is None else max_rows) / ROWS_PER_TASK)
    return (
        max(task_count, rows.sparkSession.sparkContext.defaultParallelism)
        if task_count > 1
        else None
    )


def spread(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, replacing the shuffle of the next aggregation or join.

    No partial aggregation runs before this shuffle, so use high-cardinality keys, such as employee and day.
    """
    return rows.repartition(tasks, *keys) if tasks else rows


def with_write_tasks(rows: DataFrame, tasks: int | None) -> DataFrame:
    """Attach a task count hint for the table write, since counting the rows would compute them twice.

    The hint is stored in the pending key columns' metadata and dropped when they are hashed. Hashes don't
    compress, so byte size is a reliable measure from then on.
    """
    metadata_by_col = {
        name: {**rows.schema[name].metadata, _WRITE_TASKS: tasks or 0}
        for name in pending_keys(rows)
    }
    annotated_cols = {
        name: col(quoted(name)).alias(name, metadata=meta)
        for name, meta in metadata_by_col.items()
    }
    return rows.select(
        *(annotated_cols.get(name, quoted(name)) for name in rows.columns)
    )


def write_tasks(rows: DataFrame) -> int | None:
    """Return the task count set by :func:`with_write_tasks`, or None if the metadata is absent."""
    return max(field.metadata.get(_WRITE_TASKS, 0) for field in rows.schema) or None

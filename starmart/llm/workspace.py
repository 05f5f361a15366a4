"""Scratch storage for operators that make multiple passes over a corpus."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession

from starmart.session import session_settings
from starmart.storage.scratch import Staged, stage

_SETTINGS = {
    # Shuffle files are no longer needed once a pass's output is written to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Arrow batches use off-heap memory, with one copy on the JVM side and one in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


class Workspace(ExitStack):
    """Context manager that stages temporary tables in shared storage and deletes them on exit.

    If an executor is lost, at most the current pass is recomputed. Use
    :func:`~starmart.storage.scratch.materialize` for results that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__()
        self._spark = spark

    def __enter__(self) -> "Workspace":
        self.enter_context(session_settings(self._spark, _SETTINGS))
        return self

    def stage(self, rows: DataFrame, /, **metrics: Column) -> Staged:
        return self.enter_context(stage(rows, **metrics))

    def keep(self, rows: DataFrame) -> DataFrame:
        return self.stage(rows).rows

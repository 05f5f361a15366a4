"""Staging of intermediate results in the cluster's shared directory, where they survive executor loss."""

import tempfile
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmart.storage.files import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{unique_name(prefix)}"


@dataclass(frozen=True)
class Staged:
    """Rows written by :func:`stage`. As a context manager, deletes the staging directory on exit."""

    rows: DataFrame
    metrics: dict[str, Any]
    _folder: str

    def __enter__(self) -> "Staged":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def discard(self) -> None:
        fs, path = hadoop_path(self.rows.sparkSession, self._folder)
        fs.delete(path, True)


def stage(rows: DataFrame, /, **metrics: Column) -> Staged:
    """Materialize ``rows`` as Parquet, collecting the aggregates in ``metrics`` during the write.

    Unlike ``checkpoint()``, this gives the planner accurate size statistics, which matters in iterative jobs:
    estimation errors compound across successive joins.
    """
    spark = rows.sparkSession
    staging_dir = new_folder(spark, "staged")
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.parquet(staging_dir)
    return Staged(
        spark.read.schema(rows.schema).parquet(staging_dir),
        observation.get if metrics else {},
        staging_dir,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Stage a DataFrame that is read several times, truncating its lineage."""
    return stage(rows).rows

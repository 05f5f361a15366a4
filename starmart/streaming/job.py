"""Shared streaming infrastructure: reading feeds, running jobs, and replaying historical data.

Rows may arrive months late and none may be dropped, so there are no watermarks. Without them
Spark's state store would have to hold every key ever seen. The jobs therefore keep their state in
partitioned tables. A batch reads the affected partitions, appends new rows, and rewrites a partition
only to update a row. Every step is idempotent, so a batch that Spark retries after a restart neither loses
nor duplicates rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starmart.concurrency import run_concurrently
from starmart.operators.dedup import RECORDED_AT
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.storage import files
from starmart.storage.scratch import new_folder
from starmart.storage.table import Table

DELIVERIES = 3


class Landing:
    """A folder for incoming files, with one subfolder per feed."""

    def __init__(
        self, spark: SparkSession, root: str, max_files_per_batch: int | None = None
    ) -> None:
        self.spark = spark
        self._root = root
        self._max_files_per_batch = max_files_per_batch

    def folder(self, feed: str) -> str:
        folder = f"{self._root}/{feed}"
        files.make_folder(self.spark, folder)
        return folder

    def reader(self) -> DataStreamReader:
        reader = self.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self._max_files_per_batch)
            if self._max_files_per_batch
            else reader
        )

    def stream(self, feed: str) -> DataFrame:
        """Read a source table's Parquet files as a stream, using its declared schema."""
        return self.reader().schema(SOURCE_SCHEMAS[feed]).parquet(self.folder(feed))

    def deliver(self, feed: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.folder(feed))


class StreamingJob(ABC):
    """Base class for jobs that stream from a landing zone and apply each micro-batch to stored tables."""

    @abstractmethod
    def read(self, landing: Landing) -> DataFrame:
        """Return the input stream for :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent."""

    @property
    def tables(self) -> list[Table]:
        """The tables that the job writes."""
        return [value for value in vars(self).values() if isinstance(value, Table)]

    def start(
        self,
        landing: Landing,
        checkpoint: str,
        interval: str | None = None,
        keep_superseded: int | None = None,
    ) -> StreamingQuery:
        """Start the query or resume from ``checkpoint``. Without an ``interval`` it stops once it has caught up.

        ``keep_superseded`` limits how many folders created and superseded by this process each table retains.
        """

        def process_batch(batch: DataFrame, _: int) -> None:
            self.apply(batch)
            if keep_superseded is not None:
                for table in self.tables:
                    table.expire(keep_superseded)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.read(landing)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, landing: Landing, checkpoint: str) -> None:
        """Process all files that have arrived since the last run, then return."""
        self.start(landing, checkpoint).awaitTermination()


def replay(
    spark: SparkSession,
    job: StreamingJob,
    feeds: Mapping[str, DataFrame],
    deliveries: int = DELIVERIES,
) -> None:
    """Backfill a job from stored tables, delivering slices in ``recorded_at`` order and resuming after each."""
    root = new_folder(spark, "replay")
    landing = Landing(spark, f"{root}/landing")
    slices = run_concurrently(
        spark, lambda df: split_by_entry_time(df, deliveries), feeds.values()
    )
    for delivery in zip(*slices, strict=True):
        run_concurrently(
            spark,
            lambda feed_slice: landing.deliver(*feed_slice),
            zip(feeds, delivery, strict=True),
        )
        job.catch_up(landing, f"{root}/checkpoint")


def split_by_entry_time(df: DataFrame, num_slices: int) -> list[DataFrame]:
    """Split the rows into ``num_slices`` consecutive ``recorded_at`` ranges with roughly equal row counts."""
    if num_slices == 1:
        return [df]
    recorded_at = col(RECORDED_AT)
    quantiles = percentile_approx(
        recorded_at, [n / num_slices for n in range(1, num_slices)], 100
    )
    cutoffs = df.agg(quantiles.cast("array<string>")).first()[0] or [None] * (
        num_slices - 1
    )
    before_cutoff = [
        lit(False),
        *(recorded_at < lit(cutoff).cast("timestamp_ntz") for cutoff in cutoffs),
        lit(True),
    ]
    return [df.filter(~lower & upper) for lower, upper in pairwise(before_cutoff)]

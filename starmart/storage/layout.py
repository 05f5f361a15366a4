"""File sizing and compaction: keep file counts low while enforcing a row limit per file.

A directory of n rows needs k = ceil(n / limit) files. Its rows are distributed across k tasks, each of which
rolls over to a new file at the limit. This produces fewer than 2k files regardless of skew.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from starmart.functions.dates import month_start
from starmart.functions.numbers import RAW_HOURS_TOTAL, sum_or_zero
from starmart.operators.salting import Salting
from starmart.sources.extracts import read_extract
from starmart.storage.files import make_folder
from starmart.storage.scratch import new_folder
from starmart.storage.table import Table

MAX_FILE_ROWS = 250_000
MAX_FOLDERS = 200_000


def write_sized_files(
    df: DataFrame,
    path: str,
    max_file_rows: int = MAX_FILE_ROWS,
    partition_col: str | None = None,
) -> None:
    """Write row-limited Parquet files to a new path, optionally partitioned by ``partition_col``."""
    if partition_col is None:
        _write_unpartitioned(df, path, max_file_rows, df.repartition)
        return
    counts = df.groupBy(partition_col).count().take(MAX_FOLDERS + 1)
    if len(counts) > MAX_FOLDERS:
        raise ValueError(
            f"{partition_col} has over {MAX_FOLDERS} values, too many for a folder each"
        )
    task_counts = {
        partition: math.ceil(count / max_file_rows) for partition, count in counts
    }
    bucket = Salting(
        {partition: n for partition, n in task_counts.items() if n > 1}
    ).one_bucket(df, partition_col)
    salted_df = df.withColumn("_bucket", bucket).repartition(
        max(1, sum(task_counts.values())), partition_col, "_bucket"
    )
    salted_df.drop("_bucket").write.partitionBy(partition_col).option(
        "maxRecordsPerFile", max_file_rows
    ).parquet(path)


def compact(
    table: Table,
    max_file_rows: int = MAX_FILE_ROWS,
    partitions: list[str] | None = None,
) -> None:
    """Compact a table or selected partitions. Readers see the previous version until the rewrite is published."""
    df = table.read(partitions)
    output_dir = table.next_folder()
    if partitioning := table.partitioning:
        write_sized_files(
            df.withColumn(partitioning.column, partitioning.value),
            output_dir,
            max_file_rows,
            partitioning.column,
        )
    else:
        # The scan already packs files into evenly sized splits, so coalesce them to avoid a shuffle.
        _write_unpartitioned(df, output_dir, max_file_rows, df.coalesce)
    table.publish(output_dir)


def _write_unpartitioned(
    df: DataFrame,
    path: str,
    max_file_rows: int,
    repartition_fn: Callable[[int], DataFrame],
) -> None:
    if row_count := df.count():
        repartition_fn(math.ceil(row_count / max_file_rows)).write.option(
            "maxRecordsPerFile", max_file_rows
        ).parquet(path)
    else:
        # Create only the directory, as Spark would write an empty Parquet file.
        make_folder(df.sparkSession, path)


def sized_table_write(
    spark: SparkSession, data_dir: str, max_file_rows: int = MAX_FILE_ROWS
) -> DataFrame:
    """Archive attendance as row-limited files partitioned by month, and return statistics per written partition."""
    attendance = read_extract(spark, data_dir, "attendance").withColumn(
        "month_start", month_start("work_date")
    )
    archive_dir = new_folder(spark, "attendance")
    write_sized_files(attendance, archive_dir, max_file_rows, "month_start")
    file_stats = (
        spark.read.schema(attendance.schema)
        .parquet(archive_dir)
        .groupBy("month_start", "_metadata.file_name")
        .agg(
            F.count("*").alias("rows"),
            F.sum("hours_worked").alias("hours"),
            F.sum(length("note")).alias("chars"),
        )
    )
    return file_stats.groupBy("month_start").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero("hours", RAW_HOURS_TOTAL).alias("hours_total"),
        sum_or_zero("chars").alias("note_chars"),
        F.count("*").alias("file_count"),
        F.max("rows").alias("largest_file_rows"),
    )

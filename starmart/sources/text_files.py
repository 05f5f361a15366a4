"""Read and write directories of text and CSV files.

A text file is stored either as a single file or as an ``upload=<name>`` subdirectory of consecutive
parts. :func:`write_text_files` writes the latter layout, so tasks can process a large file in parallel.
Names that may be unsafe in a path are replaced by ``~`` followed by their SHA-256 hash. The ``_names``
lookup table in the same directory maps these back to the original names.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    floor,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    row_number,
    sha2,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from starmart.functions.text import single_line
from starmart.sources.source_set import empty_table
from starmart.storage import files

LINES_PER_PART = 50_000

_BLOCK = ["path", "block_start"]
_UPLOAD_FOLDER = r"/upload=([^/]*)/part=[^/]*/[^/]*\z"
_SAFE_NAME_PATTERN = r"^[\w.-]{1,100}\z"
_NAMES_TABLE = "_names"
_NAMES_SCHEMA = "upload STRING, file_name STRING"
_BYTE_ORDER_MARK = "\ufeff"


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed CSV files with a common header, loading all columns as strings."""
    return spark.read.csv(path, header=True, escape='"')


def write_csv(df: DataFrame, path: str) -> None:
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_text_files(
    lines: DataFrame, directory: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Add a UTF-8 file to ``directory`` for each ``file_name``, with its ``line_text`` in ``line_no`` order."""
    upload_lines = lines.withColumn("upload", _folder_name(col("file_name")))
    hashed_names = (
        upload_lines.filter(col("upload").startswith("~"))
        .select("upload", "file_name")
        .distinct()
    )
    if not hashed_names.isEmpty():
        hashed_names.write.mode("append").parquet(f"{directory}/{_NAMES_TABLE}/rows")
    # Readers strip a leading byte order mark (BOM) from each part, so double it when it belongs to the data.
    is_first_line = (
        row_number().over(Window.partitionBy("upload", "part").orderBy("line_no")) == 1
    )
    bom_prefix = when(
        is_first_line & col("line_text").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    (
        upload_lines.select(
            "upload",
            floor(col("line_no") / lines_per_part).alias("part"),
            "line_no",
            "line_text",
        )
        .repartition("upload", "part")
        .select(
            "upload",
            "part",
            concat(bom_prefix, single_line("line_text")).alias("value"),
        )
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("upload", "part")
        .text(directory)
    )


def scan_lines(reader: DataFrameReader | DataStreamReader, directory: str) -> DataFrame:
    """Recursively read all lines under ``directory``, with each line's file ``path`` and block offset."""
    return reader.text(directory, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )


def with_file_names(df: DataFrame, directory: str) -> DataFrame:
    """Add the original ``file_name`` for each ``path`` under ``directory``. Aggregate lines to blocks first."""
    spark = df.sparkSession
    lookup_path = f"{directory}/{_NAMES_TABLE}/rows"
    has_lookup = files.exists(spark, lookup_path)
    name_lookup = (
        spark.read.schema(_NAMES_SCHEMA).parquet(lookup_path)
        if has_lookup
        else empty_table(spark, _NAMES_SCHEMA)
    )
    basename = url_decode(
        replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    )
    return (
        df.withColumn(
            "upload", nullif(regexp_extract("path", _UPLOAD_FOLDER, 1), lit(""))
        )
        .join(name_lookup.distinct(), "upload", "left")
        .withColumn("file_name", coalesce("file_name", "upload", basename))
        .drop("upload")
    )


def _folder_name(name: Column) -> Column:
    return when(name.rlike(_SAFE_NAME_PATTERN), name).otherwise(
        concat(lit("~"), sha2(name, 256))
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Record the read order of :func:`scan_lines`. Materialize the result, as input splits may differ between scans."""
    return lines.withColumn("position", monotonically_increasing_id())


def number_lines(
    positioned_lines: DataFrame,
    directory: str,
    parse_header: Callable[[Column], Column],
) -> DataFrame:
    """Return ``file_name``, 1-based ``line_no``, ``line_text`` and the ``header`` parsed from the file's first line.

    Only one row per block is sorted within each file. The block offsets are then joined back to the lines,
    so a file of any size stays distributed across the tasks that read it.
    """
    blocks = positioned_lines.groupBy(*_BLOCK).agg(
        F.min("position").alias("first_position"),
        count("*").alias("lines"),
        min_by("line_text", "position").alias("first_line"),
    )
    file_window = Window.partitionBy("file_name").orderBy(length("path"), *_BLOCK)
    blocks = with_file_names(blocks, directory).select(
        *_BLOCK,
        "file_name",
        (
            F.sum("lines").over(file_window) - col("lines") - col("first_position") + 1
        ).alias("shift"),
        parse_header(first("first_line").over(file_window)).alias("header"),
    )
    line_no = (col("position") + col("shift")).cast("int").alias("line_no")
    return positioned_lines.join(blocks, _BLOCK).select(
        "file_name", line_no, "line_text", "header"
    )

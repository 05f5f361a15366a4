"""Read Parquet extracts, stored as one file or directory named ``<table>.parquet`` per source table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.concurrency import run_concurrently
from starmart.sources.schemas import SOURCE_NAMES
from starmart.sources.source_set import Sources, lower_case_columns
from starmart.storage import files
from starmart.storage.table import Database


def extract_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return lower_case_columns(spark.read.parquet(extract_path(data_dir, name)), name)


def read_extracts(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Return the named extracts in the order given, listing their files concurrently."""
    return run_concurrently(
        spark, lambda name: read_extract(spark, data_dir, name), names
    )


def read_sources(
    spark: SparkSession, data_dir: str, names: Sequence[str] = SOURCE_NAMES
) -> Sources:
    """Read the named extracts from ``data_dir``, skipping any that are missing."""
    existing_names = _existing_extract_names(spark, data_dir, names)
    return Sources(
        spark,
        dict(
            zip(
                existing_names,
                read_extracts(spark, data_dir, *existing_names),
                strict=True,
            )
        ),
    )


def register_external_tables(
    database: Database, data_dir: str, names: Sequence[str] = SOURCE_NAMES
) -> None:
    """Register the extracts in ``data_dir`` as external tables in ``database`` without copying data."""
    spark = database.spark

    def register_table(name: str) -> None:
        path = files.qualify_path(spark, extract_path(data_dir, name))
        spark.catalog.createTable(f"{database.name}.{name}", path, "parquet")

    run_concurrently(
        spark,
        register_table,
        [
            name
            for name in _existing_extract_names(spark, data_dir, names)
            if not database.has_table(name)
        ],
    )


def _existing_extract_names(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> list[str]:
    return [name for name in names if files.exists(spark, extract_path(data_dir, name))]

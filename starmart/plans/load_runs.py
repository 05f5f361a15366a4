"""Batch load jobs that read a folder of extracts into a new database and return a per-table summary."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit, zeroifnull

from starmart.config import RECURRING_CONFIG, STANDARD_CONFIG, LoadConfig, read_config
from starmart.functions.numbers import HOURS_TOTAL, MONEY_TOTAL
from starmart.periods import PREVIOUS_RUN_DATE, RETENTION_CUTOFF, RUN_DATE
from starmart.plans.batch_load import create_targets, load_sources, run_load
from starmart.plans.purge import purge_leavers
from starmart.sources.extracts import register_external_tables
from starmart.sources.schemas import SOURCE_NAMES
from starmart.sources.source_set import row_counts, union_tables
from starmart.storage.scratch import shared_folder, unique_name
from starmart.storage.table import Database, Table

_CONTROL_TOTALS = {
    "hours_worked": HOURS_TOTAL,
    "leave_hours": HOURS_TOTAL,
    "net_pay": MONEY_TOTAL,
}


class LoadStopped(Exception):
    """Raised between two table writes to end a load early."""


def extracts_config(
    spark: SparkSession,
    data_dir: str,
    *overlays: str,
    sources: Sequence[str] = SOURCE_NAMES,
    **overrides,
) -> LoadConfig:
    """Register the extracts as external tables and return the standard config, with targets in the shared folder."""
    source_database = Database.scratch(spark, "extracts")
    register_external_tables(source_database, data_dir, sources)
    target_database = unique_name("warehouse")
    locations = {
        "source_database": source_database.name,
        "target_database": target_database,
        "target_root": f"{shared_folder(spark)}/{target_database}",
    }
    return read_config(spark, STANDARD_CONFIG, *overlays, **{**locations, **overrides})


def compute_control_totals(tables: Mapping[str, Table]) -> DataFrame:
    """Compute control totals for each stored table: row count, null count, and sums of hours and pay."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        sums = (
            (F.sum(column) if column in df.columns else lit(None))
            .cast(data_type)
            .alias(column)
            for column, data_type in _CONTROL_TOTALS.items()
        )
        null_cells = count("*") * len(df.columns) - sum(map(count, df.columns))
        counts = (count("*").alias("row_count"), null_cells.alias("null_cells"))
        return df.agg(lit(name).alias("target_table"), *counts, *sums)

    return union_tables(
        summarize_table(name, table.read()) for name, table in tables.items()
    )


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven tables from unfiltered sources."""
    return compute_control_totals(
        run_load(spark, extracts_config(spark, data_dir)).tables
    )


def warehouse_scheduled_load(
    spark: SparkSession,
    data_dir: str,
    previous_run: date = PREVIOUS_RUN_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run an initial load as of ``previous_run``, then run the recurring load and report the rows it added."""
    recurring_config = extracts_config(
        spark, data_dir, RECURRING_CONFIG, run_date=run_date
    )
    as_of_filters = dict.fromkeys(SOURCE_NAMES, "recorded_at < :run_date")
    initial_config = replace(
        recurring_config, run_date=previous_run, source_filters=as_of_filters
    )
    initial_counts = _count_stored_rows(run_load(spark, initial_config).tables)
    summary_df = compute_control_totals(run_load(spark, recurring_config).tables)
    return summary_df.withColumn(
        "rows_added", col("row_count") - _lookup_by_name(initial_counts, "target_table")
    )


def warehouse_restart(
    spark: SparkSession, data_dir: str, stop_after: str = "fact_employee_work"
) -> DataFrame:
    """Simulate failure recovery: interrupt the load once ``stop_after`` is written, then rerun it to completion."""

    def interrupt_load(table_name: str) -> None:
        if table_name == stop_after:
            raise LoadStopped(table_name)

    config = extracts_config(spark, data_dir)
    with suppress(LoadStopped):
        run_load(spark, config, on_stored=interrupt_load)
    counts_at_stop = _count_stored_rows(create_targets(spark, config))
    summary_df = compute_control_totals(run_load(spark, config).tables)
    return summary_df.withColumn(
        "rows_at_stop", _lookup_by_name(counts_at_stop, "target_table").cast("bigint")
    )


def warehouse_missing_sources(
    spark: SparkSession,
    data_dir: str,
    present: Sequence[str] = ("employees", "attendance"),
) -> DataFrame:
    """Load from a subset of sources. Missing attributes become null, and targets without input are skipped."""
    result = run_load(spark, extracts_config(spark, data_dir, sources=present))
    return compute_control_totals(result.tables).withColumn(
        "was_loaded", col("target_table").isin(list(result.loaded))
    )


def leaver_data_purge(
    spark: SparkSession, data_dir: str, left_before: date = RETENTION_CUTOFF
) -> DataFrame:
    """Load the warehouse, purge employees terminated before ``left_before``, and reload without restoring them."""
    config = extracts_config(spark, data_dir)
    run_load(spark, config)
    deleted_count = _lookup_by_name(
        purge_leavers(spark, config, left_before).deleted, "target_table"
    )
    return compute_control_totals(run_load(spark, config).tables).withColumn(
        "rows_purged", zeroifnull(deleted_count).cast("bigint")
    )


def source_set_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each source's column names and filtered row count for a recurring load on ``run_date``."""
    sources = load_sources(
        spark, extracts_config(spark, data_dir, RECURRING_CONFIG, run_date=run_date)
    )
    column_names = _lookup_by_name(
        {name: ",".join(df.columns) for name, df in sources.items()}, "table_name"
    )
    return row_counts(sources).select(
        col("table_name").alias("source_table"),
        column_names.alias("column_names"),
        "row_count",
    )


def _count_stored_rows(tables: Mapping[str, Table]) -> dict[str, int]:
    return dict(
        row_counts({name: table.read() for name, table in tables.items()}).collect()
    )


def _lookup_by_name(values: Mapping[str, object], name_column: str) -> Column:
    return create_map(*(lit(item) for entry in values.items() for item in entry))[
        col(name_column)
    ]

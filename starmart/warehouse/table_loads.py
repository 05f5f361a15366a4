"""Single-table loads for the warehouse.

:func:`load_target` works with any database. The jobs that follow it load a directory of extracts into
a new scratch database under the shared directory and return the loaded table.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.config import standard_targets
from starmart.sources.extracts import read_sources
from starmart.sources.source_set import Sources
from starmart.storage.loads import append_new, upsert
from starmart.storage.spec import Partitioning, TableSpec
from starmart.storage.table import Database, Table
from starmart.warehouse import dimensions, facts

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableBuilder:
    """A target table's build function and the source required to load it."""

    main_source: str
    build: Callable[[Sources], DataFrame]


DIMENSIONS = {
    "dim_employee": TableBuilder("employees", dimensions.dim_employee),
    "dim_department": TableBuilder("departments", dimensions.dim_department),
    "dim_job": TableBuilder("jobs", dimensions.dim_job),
    "dim_location": TableBuilder("office_locations", dimensions.dim_location),
    "dim_date": TableBuilder("attendance", dimensions.dim_date),
}
FACTS = {
    "fact_employee_work": TableBuilder("attendance", facts.work_to_store),
    "fact_payroll": TableBuilder("payroll_transactions", facts.payroll_to_store),
}

PAYROLL_STAR = TableSpec(
    "fact_payroll_star",
    "payroll_id BIGINT, date_key INT, employee_hk STRING, job_hk STRING, department_hk STRING, "
    "location_hk STRING, net_pay DECIMAL(12,2)",
    keys=("payroll_id",),
)
EMPLOYEE_MONTHS = TableSpec(
    "fact_employee_month",
    "employee_hk STRING, month_start DATE, work_days BIGINT, hours_worked DECIMAL(20,2), leave_hours DECIMAL(20,2), "
    "gross_pay DECIMAL(22,2)",
    keys=("employee_hk", "month_start"),
    partitioning=Partitioning.by_month("month_start"),
)


def store_dimension(table: Table, rows: DataFrame, unique: bool = True) -> None:
    """Upsert rows on the dimension's key, or append them if the table has no key."""
    rows_written = (
        upsert(table, rows, unique=unique) if table.keys else table.append(rows)
    )
    log.info("dimension %s: wrote %d rows", table.name, rows_written)


def store_fact(table: Table, rows: DataFrame, unique: bool = True) -> None:
    """Append rows with new keys, or all rows if the fact table has no key."""
    rows_written = (
        append_new(table, rows, unique=unique) if table.keys else table.append(rows)
    )
    log.info("fact %s: appended %d rows", table.name, rows_written)


def load_target(database: Database, table_name: str, sources: Sources) -> Table:
    """Build and load a standard table from ``sources``, creating the table if it does not exist."""
    builder, store_fn = (
        (DIMENSIONS[table_name], store_dimension)
        if table_name in DIMENSIONS
        else (FACTS[table_name], store_fact)
    )
    df = builder.build(sources)
    table = database.table(standard_targets()[table_name])
    store_fn(table, df)
    return table


def dim_employee_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every employee in the extract with their current, cleaned personal and contact details."""
    return _load_from_extracts(
        spark, data_dir, "dim_employee", dimensions.EMPLOYEE_SOURCES
    )


def dim_department_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each department's hash key and current, trimmed name."""
    return _load_from_extracts(spark, data_dir, "dim_department", ["departments"])


def dim_job_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each job's hash key and current, trimmed title."""
    return _load_from_extracts(spark, data_dir, "dim_job", ["jobs"])


def dim_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each office location's hash key and current, capitalised city."""
    return _load_from_extracts(spark, data_dir, "dim_location", ["office_locations"])


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct attendance dates with their integer date keys."""
    return _load_from_extracts(spark, data_dir, "dim_date", ["attendance"])


def fact_employee_work_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hours worked, leave hours and the job held, per employee and attendance date."""
    return _load_from_extracts(
        spark, data_dir, "fact_employee_work", facts.WORK_SOURCES
    )


def fact_payroll_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each payment's current gross pay, tax and net pay."""
    return _load_from_extracts(
        spark, data_dir, "fact_payroll", ["payroll_transactions"]
    )


def fact_payroll_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payroll with foreign keys to all five dimensions, so pay can be sliced by any of them."""
    table = Database.scratch(spark).table(PAYROLL_STAR)
    store_fact(
        table,
        facts.build_payroll_star(
            read_sources(spark, data_dir, facts.PAYROLL_STAR_SOURCES)
        ),
    )
    return table.read()


def fact_employee_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load work, leave and pay totals per employee and month, so reports can avoid fact-to-fact joins."""
    sources = read_sources(
        spark, data_dir, ["attendance", "leave_records", "payroll_transactions"]
    )
    table = Database.scratch(spark).table(EMPLOYEE_MONTHS)
    table.replace(facts.aggregate_employee_months(sources))
    return table.read()


def _load_from_extracts(
    spark: SparkSession, data_dir: str, table_name: str, source_names: Sequence[str]
) -> DataFrame:
    return load_target(
        Database.scratch(spark), table_name, read_sources(spark, data_dir, source_names)
    ).read()

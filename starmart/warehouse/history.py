"""History tables for employee detail versions and job periods."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lag, lead, lit, struct, when

from starmart.operators.asof import VALID_FROM
from starmart.operators.dedup import RECORDED_AT
from starmart.operators.joins import salted_join
from starmart.operators.running import LastBefore, NextValue, SumBefore, scan_groups
from starmart.operators.salting import Salting
from starmart.sources.extracts import read_extract, read_sources
from starmart.sources.source_set import Sources, union_tables
from starmart.storage.spec import TableSpec
from starmart.storage.table import Database
from starmart.warehouse.dimensions import DETAIL_SOURCES, EMPLOYEE_SOURCES, clean_detail
from starmart.warehouse.records import build_job_timeline

EMPLOYEE_HISTORY = TableSpec(
    "dim_employee_history",
    "employee_id BIGINT, version_no INT, first_name STRING, last_name STRING, gender STRING, birth_date DATE, "
    "email STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ",
    keys=("employee_id", "version_no"),
)


def build_employee_history(
    sources: Sources, salting: Salting | None = None
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per change to a listed employee's cleaned details.

    ``valid_to`` is exclusive, and null for the current version. An update that cleaning cancels out, such
    as added whitespace, does not create a version; reverting to earlier values does.
    """
    updates = union_tables(
        sources.optional(name, "employee_id", RECORDED_AT, *columns).select(
            "employee_id",
            col(RECORDED_AT).alias(VALID_FROM),
            struct(*columns).alias(name),
        )
        for name, columns in DETAIL_SOURCES.items()
    )
    if salting is None:
        salting = Salting.measure(updates, "employee_id")
    listed_ids = (
        sources.required("employees", "employee_id").select("employee_id").distinct()
    )
    merged_updates = updates.groupBy("employee_id", VALID_FROM).agg(
        *(_clean_max_row(name).alias(name) for name in DETAIL_SOURCES)
    )
    merged_updates = salted_join(
        merged_updates, listed_ids, "employee_id", "inner", salting
    )

    scan_kwargs = {
        "keys": ["employee_id"],
        "order_by": [VALID_FROM],
        "salting": salting,
    }
    with_previous = scan_groups(
        merged_updates,
        scans={f"earlier_{name}": LastBefore(name) for name in DETAIL_SOURCES},
        **scan_kwargs,
    )
    fields = [
        (name, column) for name, columns in DETAIL_SOURCES.items() for column in columns
    ]
    previous_details = struct(
        *(col(f"earlier_{name}")[column].alias(column) for name, column in fields)
    )
    details = struct(
        *(
            coalesce(name, f"earlier_{name}")[column].alias(column)
            for name, column in fields
        )
    )
    is_first = (
        col("earlier_employee_personal").isNull()
        & col("earlier_employee_contact").isNull()
    )
    versions = with_previous.filter(is_first | (details != previous_details)).select(
        "employee_id", VALID_FROM, details.alias("details"), lit(1).alias("one")
    )

    numbered = scan_groups(
        versions,
        scans={"before": SumBefore("one"), "valid_to": NextValue(VALID_FROM)},
        **scan_kwargs,
    )
    version_no = (col("before") + 1).cast("int").alias("version_no")
    return numbered.select(
        "employee_id", version_no, "details.*", VALID_FROM, "valid_to"
    )


def _clean_max_row(source: str) -> Column:
    """Return an aggregate expression that selects a source's maximum raw row for a timestamp and cleans it."""
    max_row = F.max(source)
    return when(
        max_row.isNotNull(),
        struct(*(clean_detail(name, max_row[name]) for name in DETAIL_SOURCES[source])),
    )


def dim_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each employee's details with its validity period."""
    table = Database.scratch(spark).table(EMPLOYEE_HISTORY)
    table.replace(
        build_employee_history(read_sources(spark, data_dir, EMPLOYEE_SOURCES))
    )
    return table.read()


def build_job_periods(job_history: DataFrame) -> DataFrame:
    """Merge consecutive days in the same job into non-overlapping periods. ``valid_to`` is null for open periods."""
    changes = build_job_timeline(job_history, ["job_id", "start_date"]).filter(
        col(VALID_FROM) <= date.max
    )
    states = changes.withColumn(
        "state", struct(col("start_date").isNotNull().alias("covered"), "job_id")
    )
    window = Window.partitionBy("employee_id").orderBy(VALID_FROM)
    return (
        states.withColumn("is_new", ~col("state").eqNullSafe(lag("state").over(window)))
        .filter("is_new")
        .withColumn("valid_to", date_sub(lead(VALID_FROM).over(window), 1))
        .filter("state.covered")
        .select("employee_id", VALID_FROM, "valid_to", "job_id")
    )


def job_history_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten overlapping job assignments into periods with at most one job per employee and day."""
    return build_job_periods(read_extract(spark, data_dir, "job_history"))

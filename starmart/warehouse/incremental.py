"""Incremental loads into populated tables.

Each job first simulates an initial load on ``previous_run``, using the rows recorded before that
date, and then applies the rows recorded since. The functions that accept a table run that
incremental step on any warehouse.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date, when

from starmart.config import standard_targets
from starmart.functions.dates import month_start
from starmart.functions.keys import hash_key
from starmart.operators.changes import CHANGE_KIND
from starmart.periods import (
    ATTENDANCE_LOOKBACK_DAYS,
    LEAVE_LOOKBACK_DAYS,
    PREVIOUS_RUN_DATE,
    RUN_DATE,
)
from starmart.sources.extracts import read_extract, read_sources
from starmart.sources.source_set import (
    Sources,
    recorded_before,
    recorded_since,
    union_tables,
)
from starmart.storage.loads import sync_table, upsert
from starmart.storage.spec import Partitioning, TableSpec
from starmart.storage.table import Database, Table
from starmart.warehouse.dimensions import EMPLOYEE_SOURCES, dim_employee
from starmart.warehouse.facts import WORK_SOURCES, fact_payroll, work_to_store
from starmart.warehouse.records import aggregate_monthly_totals, drop_null_employee_days
from starmart.warehouse.table_loads import load_target, store_fact

EMPLOYEE_MEMBERS = TableSpec(
    "employee_members",
    "employee_hk STRING, employee_id BIGINT, member_state STRING, first_fact_date DATE",
    keys=("employee_hk",),
)
MONTHLY_HOURS = TableSpec(
    "monthly_hours",
    "employee_id BIGINT, month_start DATE, work_days BIGINT, hours_total DECIMAL(20,2)",
    keys=("employee_id", "month_start"),
    partitioning=Partitioning.by_month("month_start"),
)

# Maps each employee fact source to its date column.
_FACT_DATES = {
    "attendance": "work_date",
    "leave_records": "work_date",
    "payroll_transactions": "pay_date",
}


def merge_employee_changes(table: Table, sources: Sources, since: date) -> DataFrame:
    """Upsert employees with any row recorded on or after ``since`` and return the changed rows."""
    updated_ids = union_tables(
        recorded_since(sources.optional(name), since).select("employee_id")
        for name in EMPLOYEE_SOURCES
    )
    return sync_table(
        table,
        dim_employee(sources).join(updated_ids.distinct(), "employee_id"),
        deletes=False,
    ).rows


def dim_employee_upsert(
    spark: SparkSession, data_dir: str, previous_run: date = PREVIOUS_RUN_DATE
) -> DataFrame:
    """Upsert recent changes into the employee dimension (SCD Type 1) and label each row with its change kind."""
    sources = read_sources(spark, data_dir, EMPLOYEE_SOURCES)
    table = load_target(
        Database.scratch(spark), "dim_employee", sources.recorded_before(previous_run)
    )
    changes = merge_employee_changes(table, sources, previous_run).select(
        "employee_hk", CHANGE_KIND
    )
    return (
        table.read()
        .join(changes, "employee_hk", "left")
        .fillna({CHANGE_KIND: "unchanged"})
    )


def filter_to_lookback(
    sources: Sources,
    run_date: date,
    attendance_days: int = ATTENDANCE_LOOKBACK_DAYS,
    leave_days: int = LEAVE_LOOKBACK_DAYS,
) -> Sources:
    """Filter attendance and leave to their lookback windows from ``run_date``, keeping future-dated rows."""
    recent = {
        name: sources[name].filter(
            col("work_date") >= run_date - timedelta(days=lookback_days)
        )
        for name, lookback_days in (
            ("attendance", attendance_days),
            ("leave_records", leave_days),
        )
        if name in sources
    }
    return Sources(sources.spark, {**sources, **recent})


def fact_work_lookback_append(
    spark: SparkSession,
    data_dir: str,
    previous_run: date = PREVIOUS_RUN_DATE,
    run_date: date = RUN_DATE,
    attendance_days: int = ATTENDANCE_LOOKBACK_DAYS,
    leave_days: int = LEAVE_LOOKBACK_DAYS,
) -> DataFrame:
    """Append new days in the lookback window to the work fact. Existing rows are never updated."""
    sources = read_sources(spark, data_dir, WORK_SOURCES)
    table = load_target(
        Database.scratch(spark),
        "fact_employee_work",
        sources.recorded_before(previous_run),
    )
    store_fact(
        table,
        work_to_store(
            filter_to_lookback(sources, run_date, attendance_days, leave_days)
        ),
    )
    return table.read()


def fact_work_restatement(
    spark: SparkSession, data_dir: str, previous_run: date = PREVIOUS_RUN_DATE
) -> DataFrame:
    """Restate the work fact with all late-arriving data and return the changed rows."""
    sources = read_sources(spark, data_dir, WORK_SOURCES)
    table = load_target(
        Database.scratch(spark),
        "fact_employee_work",
        sources.recorded_before(previous_run),
    )
    return sync_table(table, work_to_store(sources)).rows


def fact_payroll_plain_append(
    spark: SparkSession, data_dir: str, previous_run: date = PREVIOUS_RUN_DATE
) -> DataFrame:
    """Append two payroll batches without cross-batch deduplication, so a payment corrected in the second is stored twice."""
    payroll = read_extract(spark, data_dir, "payroll_transactions")
    table = Database.scratch(spark).table(standard_targets()["fact_payroll"])
    for batch in (
        recorded_before(payroll, previous_run),
        recorded_since(payroll, previous_run),
    ):
        table.append(fact_payroll(Sources(spark, {"payroll_transactions": batch})))
    return table.read()


def fact_payroll_dedup_append(
    spark: SparkSession, data_dir: str, previous_run: date = PREVIOUS_RUN_DATE
) -> DataFrame:
    """Reload all payroll into a populated fact table, inserting only payments that are not already present."""
    sources = read_sources(spark, data_dir, ["payroll_transactions"])
    table = load_target(
        Database.scratch(spark), "fact_payroll", sources.recorded_before(previous_run)
    )
    store_fact(table, fact_payroll(sources))
    return table.read()


def upsert_employee_members(table: Table, sources: Sources) -> None:
    """Upsert a dimension member for every employee id in use, as a placeholder until it appears in ``employees``."""
    listed_ids = sources.required("employees", "employee_id").select(
        "employee_id", lit(True).alias("is_listed")
    )
    fact_references = (
        sources.optional(name, "employee_id", date_col).select(
            "employee_id", col(date_col).alias("fact_date")
        )
        for name, date_col in _FACT_DATES.items()
    )
    members = (
        union_tables([listed_ids, *fact_references])
        .filter(col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.max("is_listed").alias("is_listed"),
            F.min("fact_date").alias("first_fact_date"),
        )
        .join(table.read().select("employee_id", "member_state"), "employee_id", "left")
    )
    state = (
        when(col("is_listed").isNull(), "placeholder")
        .when(col("member_state").isin("placeholder", "resolved"), "resolved")
        .otherwise("listed")
    )
    upsert(
        table,
        members.withColumns(
            {"employee_hk": hash_key("employee_id"), "member_state": state}
        ),
        unique=True,
    )


def late_employee_placeholders(
    spark: SparkSession, data_dir: str, previous_run: date = PREVIOUS_RUN_DATE
) -> DataFrame:
    """Create placeholder dimension members for late-arriving employees, then resolve them under the same key."""
    sources = read_sources(spark, data_dir, ["employees", *_FACT_DATES])
    table = Database.scratch(spark).table(EMPLOYEE_MEMBERS)
    upsert_employee_members(table, sources.recorded_before(previous_run))
    upsert_employee_members(table, sources)
    return table.read()


def refresh_monthly_hours(
    table: Table, attendance: DataFrame, since: date
) -> DataFrame:
    """Recompute months with attendance recorded on or after ``since`` and return the changed rows.

    A late-arriving record may replace a day's hours rather than add to them, so each affected month is
    recomputed in full. Other months are neither aggregated nor rewritten.
    """
    new_records = drop_null_employee_days(recorded_since(attendance, since))
    affected_months = new_records.select(
        month_start("work_date").alias("month_start")
    ).distinct()
    month_by_partition = dict(
        affected_months.select(
            table.partitioning.label, unix_date("month_start")
        ).collect()
    )
    in_affected_month = unix_date(month_start("work_date")).isin(
        list(month_by_partition.values())
    )
    min_date = date_from_unix_date(lit(min(month_by_partition.values(), default=0)))
    affected_records = attendance.filter(
        (col("work_date") >= min_date) & in_affected_month
    )
    return sync_table(
        table,
        aggregate_monthly_totals(affected_records),
        deletes=False,
        replacing=table.read(month_by_partition),
    ).rows


def monthly_hours_refresh(
    spark: SparkSession, data_dir: str, previous_run: date = PREVIOUS_RUN_DATE
) -> DataFrame:
    """Incrementally refresh the summary of hours per employee and month with new and late-arriving attendance."""
    attendance = read_extract(spark, data_dir, "attendance")
    table = Database.scratch(spark).table(MONTHLY_HOURS)
    table.append(aggregate_monthly_totals(recorded_before(attendance, previous_run)))
    changes = refresh_monthly_hours(table, attendance, previous_run)
    changed_keys = changes.select(*table.keys, lit(True).alias("was_changed"))
    return (
        table.read()
        .join(changed_keys, list(table.keys), "left")
        .fillna({"was_changed": False})
    )

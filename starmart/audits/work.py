"""Audits of records missing from the work fact and of job history that makes job assignments ambiguous."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    getbit,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from starmart.functions.dates import day_block, day_in_block, month_start
from starmart.functions.numbers import HOURS_TOTAL, RAW_HOURS_TOTAL, hours, sum_or_zero
from starmart.periods import ATTENDANCE_LOOKBACK_DAYS, LEAVE_LOOKBACK_DAYS
from starmart.sources.extracts import read_extract, read_extracts, read_sources
from starmart.sources.source_set import Sources, union_tables, union_with_labels
from starmart.warehouse.facts import WORK_SOURCES, build_employee_work
from starmart.warehouse.records import (
    EMPLOYEE_DAY,
    build_day_bitmaps,
    drop_null_employee_days,
)

# Sentinel end day for open-ended intervals, greater than the epoch day of any date.
_OPEN_END = 2**40


def reconcile_work(sources: Sources) -> DataFrame:
    """Total rows and hours per month at three steps: raw source, deduplicated by employee and day, and fact."""
    hours_worked = hours("hours_worked")
    month = month_start("work_date").alias("month_start")
    daily_totals = (
        sources.required("attendance", *EMPLOYEE_DAY, "hours_worked")
        .groupBy(*EMPLOYEE_DAY)
        .agg(
            count("*").alias("source_rows"),
            F.sum(hours_worked).alias("source_hours"),
            F.max(hours_worked).alias("day_hours"),
        )
        .select(
            month, "source_rows", "source_hours", lit(1).alias("day_rows"), "day_hours"
        )
    )
    fact = build_employee_work(sources).select(
        month, lit(1).alias("fact_rows"), col("hours_worked").alias("fact_hours")
    )
    sum_exprs = (
        sum_or_zero(f"{step}_{measure}", data_type).alias(f"{step}_{measure}")
        for step in ("source", "day", "fact")
        for measure, data_type in (("rows", "bigint"), ("hours", HOURS_TOTAL))
    )
    return union_tables([daily_totals, fact]).groupBy("month_start").agg(*sum_exprs)


def work_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile attendance with the work fact, showing losses from same-day duplicates and unknown employees."""
    return reconcile_work(read_sources(spark, data_dir, WORK_SOURCES))


def find_leave_without_attendance(leave: DataFrame, attendance: DataFrame) -> DataFrame:
    """Return leave days that have no attendance record, with their ``filings`` count and max ``leave_hours``."""
    leave_days = (
        drop_null_employee_days(leave)
        .groupBy(*EMPLOYEE_DAY)
        .agg(
            count_distinct("leave_id").alias("filings"),
            hours(F.max("leave_hours")).alias("leave_hours"),
        )
    )
    return (
        leave_days.withColumn("day_block", day_block("work_date"))
        .join(build_day_bitmaps(attendance), ["employee_id", "day_block"], "left")
        .filter(getbit(zeroifnull("day_bits"), day_in_block("work_date")) == 0)
        .select(*leave_days.columns)
    )


def leave_without_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report leave days missing from the work fact, which only covers days with attendance."""
    return find_leave_without_attendance(
        *read_extracts(spark, data_dir, "leave_records", "attendance")
    )


def count_late_arrivals(
    df: DataFrame, hours_column: str, lookback_days: int
) -> DataFrame:
    """Count distinct late-arriving rows, and those outside the lookback window, per month of ``work_date``."""
    lag = datediff(col("recorded_at").cast("date"), "work_date")
    return (
        df.filter(col("work_date").isNotNull())
        .distinct()
        .groupBy(month_start("work_date").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(lag > 0).alias("late_rows"),
            count_if(lag > lookback_days).alias("missed_rows"),
            sum_or_zero(
                when(lag > lookback_days, col(hours_column)), RAW_HOURS_TOTAL
            ).alias("missed_hours"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def lookback_missed_rows(
    spark: SparkSession,
    data_dir: str,
    attendance_days: int = ATTENDANCE_LOOKBACK_DAYS,
    leave_days: int = LEAVE_LOOKBACK_DAYS,
) -> DataFrame:
    """Report how much attendance and leave data arrives too late for an incremental load's lookback window."""
    attendance, leave = read_extracts(spark, data_dir, "attendance", "leave_records")
    late_arrivals = {
        "attendance": count_late_arrivals(attendance, "hours_worked", attendance_days),
        "leave_records": count_late_arrivals(leave, "leave_hours", leave_days),
    }
    return union_with_labels("source_table", late_arrivals)


def audit_job_history(job_history: DataFrame) -> DataFrame:
    """Count each employee's distinct job intervals and those that are invalid, overlap an earlier one or follow a gap.

    Intervals with the same start date all overlap, so they are pre-aggregated. The window then
    processes at most one row per employee and start date.
    """
    intervals = job_history.select(
        "employee_id", "job_id", "start_date", "end_date"
    ).filter("employee_id IS NOT NULL")
    first_day = unix_date("start_date")
    last_day = coalesce(unix_date("end_date"), lit(_OPEN_END))
    is_valid = first_day <= last_day
    per_start_date = (
        intervals.distinct()
        .groupBy("employee_id", "start_date")
        .agg(
            count("*").alias("spells"),
            count_if(is_valid).alias("valid"),
            F.max(when(is_valid, last_day)).alias("last_day"),
        )
    )
    prior_window = (
        Window.partitionBy("employee_id")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_valid = col("valid") > 0
    gap_days = col("uncovered")
    return (
        per_start_date.withColumn(
            "uncovered",
            when(has_valid, first_day - F.max("last_day").over(prior_window) - 1),
        )
        .groupBy("employee_id")
        .agg(
            F.sum("spells").alias("spell_count"),
            F.sum(col("spells") - col("valid")).alias("invalid_spells"),
            (F.sum("valid") - count_if(has_valid) + count_if(gap_days < 0)).alias(
                "overlapping_spells"
            ),
            count_if(gap_days > 0).alias("gap_count"),
            sum_or_zero(when(gap_days > 0, gap_days)).alias("gap_days"),
        )
    )


def job_history_flaws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlaps, gaps and invalid intervals that make an employee's job on a given day ambiguous or unknown."""
    return audit_job_history(read_extract(spark, data_dir, "job_history"))

"""Business rules for raw HR records, shared by loads, audits and reports."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    datediff,
    expr,
    lit,
    when,
)

from starmart.functions.dates import day_block, day_in_block, month_start, week_start
from starmart.functions.numbers import HOURS, HOURS_TOTAL, money, or_zero
from starmart.functions.text import trim_lower
from starmart.operators.asof import LookupPlan, asof_join, build_timeline
from starmart.operators.dedup import RECORDED_AT, deduplicate_latest
from starmart.operators.joins import join_small_right
from starmart.operators.sizing import spread, estimate_task_count

EMPLOYEE_DAY = ("employee_id", "work_date")


def get_current_values(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the requested columns from the latest row for each key.

    Ties between versions are broken by column from left to right, so columns after the last requested
    one can't affect the result and are pruned.
    """
    tiebreak_columns = df.columns[: max(map(df.columns.index, columns)) + 1]
    required_columns = [
        name for name in df.columns if name in (key, RECORDED_AT, *tiebreak_columns)
    ]
    return deduplicate_latest(df.select(*required_columns), key).select(key, *columns)


def distinct_ids(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Return the distinct ids with ``flag_col`` set to true, to identify matches after a left join."""
    return df.select(key).distinct().withColumn(flag_col, lit(True))


def nullify_unknown_keys(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left join ``dimension``, which has one row per key, and set unmatched ``key`` values to null."""
    joined = join_small_right(df, dimension.withColumn("_known", lit(True)), key)
    return joined.withColumn(key, when(col("_known"), col(key))).drop("_known")


def get_current_payments(payroll: DataFrame) -> DataFrame:
    """Return the latest version of each payment, rounded to cents and with ``net_pay`` added."""
    return round_to_cents(deduplicate_latest(payroll, "payroll_id"))


def round_to_cents(payroll: DataFrame) -> DataFrame:
    """Round gross pay and tax to cents before deriving net pay, so the three stored amounts always reconcile."""
    gross = money("gross_pay")
    tax = money("tax_amount")
    return payroll.withColumns({"gross_pay": gross, "tax_amount": tax}).withColumn(
        "net_pay", money(col("gross_pay") - col("tax_amount"))
    )


def get_regular_payments(payroll: DataFrame) -> DataFrame:
    """Return current payments of type 'regular' with positive gross pay."""
    return get_current_payments(payroll).filter(
        (trim_lower("pay_type") == "regular") & (col("gross_pay") > 0)
    )


def drop_null_employee_days(df: DataFrame) -> DataFrame:
    """Drop attendance or leave rows with a null ``employee_id`` or ``work_date``."""
    return df.filter(col("employee_id").isNotNull() & col("work_date").isNotNull())


def work_days(attendance: DataFrame) -> DataFrame:
    """Return one row per employee and attended day. Recorded hours are cumulative, so ``day_hours`` is the maximum."""
    day_hours = or_zero(F.max("hours_worked"), HOURS)
    return (
        drop_null_employee_days(attendance)
        .groupBy(*EMPLOYEE_DAY)
        .agg(day_hours.alias("day_hours"))
    )


def aggregate_weekly_totals(attendance: DataFrame, *periods: Column) -> DataFrame:
    """Compute ``work_days`` and ``hours_total`` per employee, ``week_start`` and any additional ``periods``.

    Each day of the week is a separate aggregate in one group, so a task holds one row per week, not per day.
    """
    attendance_records = drop_null_employee_days(attendance).select(
        "employee_id",
        week_start("work_date").alias("week_start"),
        *periods,
        datediff("work_date", week_start("work_date")).alias("weekday"),
        col("hours_worked").cast(HOURS),
    )
    daily_hours = (
        or_zero(F.max(when(col("weekday") == day, col("hours_worked"))), HOURS)
        for day in range(7)
    )
    attended_day_count = bit_count(bit_or(expr("shiftleft(1, weekday)")))
    attendance_records = spread(
        attendance_records, estimate_task_count(attendance), "employee_id", "week_start"
    )
    return attendance_records.groupBy(*attendance_records.columns[:-2]).agg(
        attended_day_count.cast("bigint").alias("work_days"),
        reduce(add, daily_hours).cast(HOURS_TOTAL).alias("hours_total"),
    )


def aggregate_monthly_totals(attendance: DataFrame) -> DataFrame:
    """Compute ``work_days`` and ``hours_total`` per employee and ``month_start``."""
    return (
        aggregate_weekly_totals(
            attendance, month_start("work_date").alias("month_start")
        )
        .groupBy("employee_id", "month_start")
        .agg(
            F.sum("work_days").alias("work_days"),
            F.sum("hours_total").cast(HOURS_TOTAL).alias("hours_total"),
        )
    )


def build_day_bitmaps(df: DataFrame) -> DataFrame:
    """Encode each employee's dates as one ``day_bits`` bitmap per nine-week ``day_block``.

    This shuffles one row per block, whereas selecting distinct dates would shuffle one per day.
    """
    day_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), day_in_block("work_date")
    )
    return (
        drop_null_employee_days(df)
        .groupBy("employee_id", day_block("work_date").alias("day_block"))
        .agg(bit_or(day_bit).alias("day_bits"))
    )


def get_valid_site_readings(attendance: DataFrame) -> DataFrame:
    """Return attendance records with positive hours and a non-null employee, date and location."""
    return drop_null_employee_days(attendance).filter(
        col("location_id").isNotNull() & (col("hours_worked") > 0)
    )


def aggregate_daily_site_hours(attendance: DataFrame) -> DataFrame:
    """Compute ``site_hours``, the maximum hours worked per employee, day and location."""
    site_hours = F.max("hours_worked").alias("site_hours")
    valid_records = spread(
        get_valid_site_readings(attendance),
        estimate_task_count(attendance),
        *EMPLOYEE_DAY,
    )
    return valid_records.groupBy(*EMPLOYEE_DAY, "location_id").agg(site_hours)


def select_job_assignments(job_history: DataFrame) -> DataFrame:
    """Select the employee, job and date columns of each assignment. ``end_date`` is optional."""
    date_columns = (
        col(name).cast("date")
        for name in ("start_date", "end_date")
        if name in job_history.columns
    )
    return job_history.select("employee_id", "job_id", *date_columns)


def build_job_timeline(
    job_history: DataFrame, value_columns: Sequence[str] = ("job_id",)
) -> DataFrame:
    """Build a timeline of the dates on which each employee's job may change."""
    return build_timeline(
        select_job_assignments(job_history),
        "employee_id",
        "start_date",
        "end_date",
        value_columns,
    )


def join_job_asof(
    facts: DataFrame,
    job_history: DataFrame,
    date_col: str,
    value_columns: Sequence[str] = ("job_id",),
    one_per_day: bool = False,
) -> DataFrame:
    """Add ``value_columns`` from the employee's job assignment as of each row's ``date_col``.

    Set ``one_per_day`` for facts with one row per employee and date, which can't have a hot key.
    """
    assignments = select_job_assignments(job_history)
    plan = LookupPlan.measure(
        "employee_id", [assignments], None if one_per_day else facts
    )
    validity_kwargs = {"start": "start_date", "end": "end_date"}
    return asof_join(
        facts,
        assignments,
        key="employee_id",
        at=date_col,
        values=value_columns,
        plan=plan,
        **validity_kwargs,
    )

"""Headcount, turnover, retention and job transition reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    when,
    year,
)

from starmart.functions.dates import explode_dates, month_start
from starmart.functions.numbers import ratio, sum_or_zero
from starmart.operators.dedup import deduplicate_by_max
from starmart.periods import RUN_DATE, month_ends, month_starts
from starmart.sources.extracts import read_extract, read_extracts
from starmart.warehouse.records import get_current_values, join_job_asof

RETENTION_MARKS = (90, 180, 365, 730)


def valid_employments(employees_df: DataFrame, *columns: str) -> DataFrame:
    """Return current employment dates and ``columns`` for employees with a hire date and no earlier termination."""
    current_df = get_current_values(
        employees_df, "employee_id", "hire_date", "termination_date", *columns
    )
    return current_df.filter(
        col("hire_date") <= coalesce("termination_date", "hire_date")
    )


def month_end_headcount(
    employees_df: DataFrame, job_history_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Count active employees by job as of each of ``snapshot_dates``."""
    active_df = (
        valid_employments(employees_df)
        .withColumn("month_end", explode_dates(snapshot_dates))
        .filter(
            col("month_end").between(
                col("hire_date"), coalesce("termination_date", "month_end")
            )
        )
        .select("employee_id", "month_end")
    )
    with_job_df = join_job_asof(
        active_df, job_history_df, "month_end", one_per_day=True
    )
    return with_job_df.groupBy("month_end", "job_id").agg(count("*").alias("headcount"))


def headcount_by_job_month(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the headcount per job at each of the last twelve month ends."""
    return month_end_headcount(
        *read_extracts(spark, data_dir, "employees", "job_history"),
        month_ends(run_date)
    )


def monthly_turnover(employees_df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Compute opening and closing headcount, hires, leavers and turnover rate per department and month."""
    hire_month = col("hired")
    termination_month = col("left")
    month = col("month_start")
    cohorts_df = (
        valid_employments(employees_df, "department_id")
        .withColumns(
            {"hired": month_start("hire_date"), "left": month_start("termination_date")}
        )
        .groupBy("department_id", "hired", "left")
        .agg(count("*").alias("people"))
    )
    metric_conditions = {
        "opening_count": (hire_month < month)
        & (termination_month.isNull() | (termination_month >= month)),
        "hires": hire_month == month,
        "leavers": termination_month == month,
    }
    return (
        cohorts_df.withColumn("month_start", explode_dates(months))
        .groupBy("department_id", "month_start")
        .agg(
            *(
                sum_or_zero(when(condition, col("people"))).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        .withColumn(
            "closing_count", col("opening_count") + col("hires") - col("leavers")
        )
        .withColumn(
            "turnover_rate",
            ratio("leavers", (col("opening_count") + col("closing_count")) / 2),
        )
    )


def turnover_by_department(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return hires, leavers and turnover per department for each of the last twelve months."""
    return monthly_turnover(
        read_extract(spark, data_dir, "employees"), month_starts(run_date)
    )


def cohort_retention(
    employees_df: DataFrame,
    run_date: date,
    milestone_days: Sequence[int] = RETENTION_MARKS,
) -> DataFrame:
    """Compute retention per hire year and milestone, over employees whose milestone date is before ``run_date``."""
    milestone_date = date_add("hire_date", col("days_after"))
    return (
        valid_employments(employees_df)
        .withColumn("days_after", explode(lit(list(milestone_days))))
        .filter(milestone_date < run_date)
        .groupBy(year("hire_date").alias("hire_year"), "days_after")
        .agg(
            count("*").alias("observed_count"),
            count_if(
                coalesce("termination_date", milestone_date) >= milestone_date
            ).alias("retained_count"),
        )
        .withColumn("retention_rate", ratio("retained_count", "observed_count"))
    )


def hire_cohort_retention(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the share of each year's hires still employed after 90, 180, 365 and 730 days."""
    return cohort_retention(read_extract(spark, data_dir, "employees"), run_date)


def career_moves(job_history_df: DataFrame) -> DataFrame:
    """Aggregate transitions between each employee's consecutive jobs. If jobs share a start date, keep the longest."""
    job_starts_df = job_history_df.dropna(
        subset=["employee_id", "job_id", "start_date"]
    ).select(
        "employee_id",
        "start_date",
        col("end_date").isNull().alias("is_open"),
        "end_date",
        "job_id",
    )
    employee_window = Window.partitionBy("employee_id").orderBy("start_date")
    transitions_df = deduplicate_by_max(
        job_starts_df, ["employee_id", "start_date"]
    ).select(
        "employee_id",
        lag("job_id").over(employee_window).alias("from_job_id"),
        col("job_id").alias("to_job_id"),
        datediff("start_date", lag("start_date").over(employee_window)).alias("days"),
    )
    stats_df = (
        transitions_df.filter(col("from_job_id") != col("to_job_id"))
        .groupBy("from_job_id", "to_job_id")
        .agg(
            count("*").alias("move_count"),
            count_distinct("employee_id").alias("employee_count"),
            avg("days").alias("mean_days"),
        )
    )
    share = col("move_count") / F.sum("move_count").over(
        Window.partitionBy("from_job_id")
    )
    return stats_df.select(
        *stats_df.drop("mean_days").columns, share.alias("move_share"), "mean_days"
    )


def job_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each job transition and the mean number of days between the two start dates."""
    return career_moves(read_extract(spark, data_dir, "job_history"))

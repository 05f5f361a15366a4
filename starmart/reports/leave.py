"""Reports on absence spells and leave hours by type."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, year

from starmart.functions.numbers import HOURS_TOTAL, hours, sum_or_zero
from starmart.functions.text import trim_lower
from starmart.operators.dedup import deduplicate_latest
from starmart.operators.intervals import merge_intervals
from starmart.periods import RUN_DATE
from starmart.sources.extracts import read_extract
from starmart.warehouse.records import EMPLOYEE_DAY, drop_null_employee_days

LEAVE_KINDS = ("annual", "sick", "training", "parental", "unpaid")


def absence_spells(leave: DataFrame, max_step: int = 3) -> DataFrame:
    """Merge leave days at most ``max_step`` days apart into spells. The default of 3 spans a weekend."""
    leave_days = (
        drop_null_employee_days(leave)
        .groupBy(*EMPLOYEE_DAY)
        .agg(hours(F.max("leave_hours")).alias("day_hours"))
        .filter(col("day_hours") > 0)
    )
    agg_exprs = (
        count("*").alias("leave_days"),
        F.sum("day_hours").alias("leave_hours"),
    )
    return merge_intervals(
        leave_days,
        "employee_id",
        "work_date",
        "work_date",
        *agg_exprs,
        max_step=max_step,
    )


def leave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report continuous absence spells built from daily leave records."""
    return absence_spells(read_extract(spark, data_dir, "leave_records"))


def absence_frequency(
    leave: DataFrame, run_date: date, lookback_weeks: int = 52
) -> DataFrame:
    """Compute sick spells, sick days and Bradford factor per employee for the ``lookback_weeks`` before ``run_date``.

    Only the latest record for each employee and day is counted.
    """
    in_lookback = (col("work_date") >= run_date - timedelta(weeks=lookback_weeks)) & (
        col("work_date") < run_date
    )
    return (
        absence_spells(
            deduplicate_latest(leave.filter(in_lookback), *EMPLOYEE_DAY).filter(
                trim_lower("leave_type") == "sick"
            )
        )
        .groupBy("employee_id")
        .agg(count("*").alias("sick_spells"), F.sum("leave_days").alias("sick_days"))
        .withColumn(
            "bradford_factor",
            col("sick_spells") * col("sick_spells") * col("sick_days"),
        )
    )


def sick_absence_frequency(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the Bradford factor (spells squared times sick days), which scores frequent short absences higher."""
    return absence_frequency(read_extract(spark, data_dir, "leave_records"), run_date)


def yearly_leave(leave: DataFrame) -> DataFrame:
    """Sum hours by employee, year and leave type, using the latest record for each employee and day."""
    normalized_type = trim_lower("leave_type")
    leave_days = deduplicate_latest(
        drop_null_employee_days(leave), *EMPLOYEE_DAY
    ).withColumn(
        "kind",
        when(normalized_type.isin(*LEAVE_KINDS), normalized_type).otherwise("other"),
    )
    agg_exprs = (
        sum_or_zero(when(col("kind") == kind, hours("leave_hours")), HOURS_TOTAL).alias(
            f"{kind}_hours"
        )
        for kind in (*LEAVE_KINDS, "other")
    )
    return leave_days.groupBy("employee_id", year("work_date").alias("leave_year")).agg(
        *agg_exprs
    )


def leave_hours_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's yearly leave hours, with one column per leave type."""
    return yearly_leave(read_extract(spark, data_dir, "leave_records"))

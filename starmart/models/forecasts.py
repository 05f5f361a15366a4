"""Forecast hours per site for the coming weeks and headcount per job for the coming year."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lead,
    posexplode,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from starmart.functions.dates import explode_dates
from starmart.operators.asof import VALID_FROM
from starmart.periods import RUN_DATE, add_months, month_ends
from starmart.sources.extracts import read_extract
from starmart.sources.source_set import recorded_before
from starmart.storage.scratch import materialize
from starmart.warehouse.records import (
    build_job_timeline,
    aggregate_daily_site_hours,
    get_valid_site_readings,
)

FORECAST_START = add_months(RUN_DATE, -2)
HISTORY_WEEKS = 8


def forecast_site_hours(
    attendance: DataFrame,
    start: date,
    horizon_days: int = 28,
    history_weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Forecast daily hours per site from ``start``, using attendance dated and recorded before it.

    Hours follow a weekly schedule, so each forecast is the trimmed mean of the site's last ``history_weeks``
    totals for that weekday, counting days without readings as zero. Dropping the highest and lowest totals
    removes outliers such as a public holiday, a 10x entry error or an incomplete final week.
    """
    if history_weeks < 3:
        raise ValueError("a trimmed mean needs at least three weeks")
    history = recorded_before(attendance, start).filter(col("work_date") < start)
    daily = (
        aggregate_daily_site_hours(
            history.filter(col("work_date") >= start - timedelta(weeks=history_weeks))
        )
        .groupBy("location_id", "work_date")
        .agg(F.sum("site_hours").alias("hours"))
    )
    min_hours = when(count("*") == history_weeks, F.min("hours")).otherwise(0)
    trimmed_mean = (F.sum("hours") - F.max("hours") - min_hours).cast("double") / (
        history_weeks - 2
    )
    weekday_means = daily.groupBy(
        "location_id", weekday("work_date").alias("weekday")
    ).agg(trimmed_mean.alias("hours"))
    return (
        get_valid_site_readings(history)
        .select("location_id")
        .distinct()
        .withColumn(
            "work_date",
            explode_dates(
                start + timedelta(days=offset) for offset in range(horizon_days)
            ),
        )
        .withColumn("weekday", weekday("work_date"))
        .join(weekday_means, ["location_id", "weekday"], "left")
        .select("location_id", "work_date", zeroifnull("hours").alias("forecast_hours"))
    )


def site_hours_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    history_weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Forecast daily hours per site for the four weeks from ``start``, for workforce planning."""
    return forecast_site_hours(
        read_extract(spark, data_dir, "attendance"), start, history_weeks=history_weeks
    )


def monthly_transition_rates(
    job_history: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute the monthly ``rate`` per ``from_job`` and ``to_job`` over the month ends in ``snapshot_dates``.

    Every job held on any of those dates has a self-transition row, with its headcount on the last date as ``people``.
    A job's rates sum to 1 minus its exit rate. A job with no observed transitions has a self-transition rate of 1.
    """
    employee_window = Window.partitionBy("employee_id")
    day, to_job = col("day"), col("to_job")
    transitions = (
        build_job_timeline(job_history)
        .withColumn("until", lead(VALID_FROM).over(employee_window.orderBy(VALID_FROM)))
        .withColumn("day", explode_dates(snapshot_dates))
        .filter(
            (day >= col(VALID_FROM)) & (col("until").isNull() | (day < col("until")))
        )
        .withColumns(
            {
                "from_job": col("job_id"),
                "to_job": lead("job_id").over(employee_window.orderBy("day")),
            }
        )
        .filter(col("from_job").isNotNull())
    )
    counts = transitions.groupBy("from_job", "to_job").agg(
        count_if(day < snapshot_dates[-1]).alias("steps"),
        count_if(day == snapshot_dates[-1]).alias("people"),
    )
    job_window = Window.partitionBy("from_job")
    self_transition = struct(
        col("from_job").alias("to_job"),
        (col("all_steps") == 0).cast("double").alias("rate"),
    )
    observed_transition = struct(to_job, try_divide("steps", "all_steps").alias("rate"))
    return (
        counts.withColumns(
            {
                "all_steps": F.sum("steps").over(job_window),
                "people": F.sum("people").over(job_window),
            }
        )
        .select(
            "from_job", "people", inline(array(self_transition, observed_transition))
        )
        .filter(to_job.isNotNull())
        .groupBy("from_job", "to_job", "people")
        .agg(F.max("rate").alias("rate"))
    )


def project_headcount(transitions: DataFrame, months: int = 12) -> DataFrame:
    """Project headcount by applying :func:`monthly_transition_rates` as a Markov chain with no new hires.

    Each month takes one join and one aggregation. Earlier months are carried forward on each job's
    self-transition row, so the query plan is a single chain rather than a union of increasingly long ones.
    """
    transitions = materialize(transitions)
    rates = transitions.select(col("from_job").alias("job_id"), "to_job", "rate")
    state = transitions.filter(col("from_job") == col("to_job")).select(
        col("from_job").alias("job_id"), col("people").cast("double").alias("month_0")
    )
    is_self_transition = col("job_id") == col("to_job")
    prior_month_aggs = []
    for month in range(1, months + 1):
        headcount = F.sum(col(f"month_{month - 1}") * col("rate")).alias(
            f"month_{month}"
        )
        state = (
            state.join(rates, "job_id")
            .groupBy(col("to_job").alias("job_id"))
            .agg(*prior_month_aggs, headcount)
        )
        prior_month_aggs.append(
            F.max(when(is_self_transition, col(f"month_{month}"))).alias(
                f"month_{month}"
            )
        )
    monthly_headcounts = array(*(f"month_{month}" for month in range(1, months + 1)))
    return state.select("job_id", posexplode(monthly_headcounts)).select(
        (col("pos") + 1).alias("months_ahead"),
        "job_id",
        col("col").alias("expected_headcount"),
    )


def headcount_projection(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Project twelve months of headcount per job from the past year's transitions and exits, assuming no hires."""
    return project_headcount(
        monthly_transition_rates(
            read_extract(spark, data_dir, "job_history"), month_ends(run_date)
        )
    )

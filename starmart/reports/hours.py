"""Reports on hours worked by job, weekday, week and rolling window, and on distinct worker counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
    unix_date,
)

from starmart.functions.dates import month_start
from starmart.functions.numbers import HOURS_TOTAL, sum_or_zero
from starmart.sources.catalog import expose_views
from starmart.sources.extracts import read_extract, read_sources
from starmart.sources.source_set import Sources
from starmart.storage.loads import upsert_with_reducer
from starmart.storage.spec import TableSpec
from starmart.storage.table import Database, Table
from starmart.warehouse.dimensions import DETAIL_SOURCES, dim_date, dim_employee
from starmart.warehouse.facts import (
    WORK_SOURCES,
    build_employee_work,
    fact_employee_work,
)
from starmart.warehouse.records import (
    get_current_values,
    aggregate_weekly_totals,
    drop_null_employee_days,
    work_days,
)

WORKER_SKETCHES = TableSpec(
    "site_worker_sketches",
    "location_id BIGINT, month_start DATE, workers BINARY",
    ("location_id", "month_start"),
)
# A sketch retains 2^13 hashes (at most 64 KiB). Counts are exact below that cardinality, with about 1% error above.
_SKETCH_BITS = 13

# Pre-aggregate to at most seven rows per employee before joining to the large employee dimension.
_HOURS_BY_WEEKDAY_AND_GENDER = """
WITH per_employee AS (
    SELECT f.employee_hk, weekday(d.date_value) + 1 AS weekday_no, count(*) AS work_days,
           sum(f.hours_worked) AS hours_worked, sum(f.leave_hours) AS leave_hours
    FROM fact_employee_work f JOIN dim_date d ON f.work_date = d.date_value
    GROUP BY ALL
)
SELECT p.weekday_no, e.gender, sum(p.work_days) AS work_days, count(*) AS employee_count,
       CAST(coalesce(sum(p.hours_worked), 0) AS DECIMAL(20,2)) AS hours_worked,
       CAST(coalesce(sum(p.leave_hours), 0) AS DECIMAL(20,2)) AS leave_hours
FROM per_employee p JOIN dim_employee e USING (employee_hk)
GROUP BY ALL
"""


def hours_per_title(sources: Sources) -> DataFrame:
    """Aggregate fact row count, distinct employees, hours worked and leave hours per job title and month.

    Each title's minimum job ID serves as its surrogate key and is attached to the job timeline. The fact
    table may be heavily skewed by job, so this avoids joining it on job ID or adding the title string to it.
    """
    jobs_df = get_current_values(
        sources.optional("jobs", "job_id", "job_title"), "job_id", "job_title"
    )
    jobs_df = jobs_df.withColumn("job_title", trim("job_title"))
    titles_df = jobs_df.groupBy("job_title").agg(F.min("job_id").alias("title_id"))
    totals_df = (
        build_employee_work(
            sources, jobs=jobs_df.join(titles_df, "job_title", "left").drop("job_title")
        )
        .groupBy("title_id", month_start("work_date").alias("month_start"))
        .agg(
            count("*").alias("work_days"),
            count_distinct("employee_id").alias("employee_count"),
            sum_or_zero("hours_worked", HOURS_TOTAL).alias("hours_worked"),
            sum_or_zero("leave_hours", HOURS_TOTAL).alias("leave_hours"),
        )
    )
    return totals_df.join(titles_df, "title_id", "left").select(
        "job_title", *totals_df.columns[1:]
    )


def hours_by_job_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours worked and leave hours per job title and month, using each employee's job as of the work date."""
    return hours_per_title(read_sources(spark, data_dir, WORK_SOURCES))


def star_views_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the work fact and two dimensions as SQL views, then query hours by weekday and gender."""
    sources = read_sources(spark, data_dir, [*WORK_SOURCES, *DETAIL_SOURCES])
    expose_views(
        {
            builder.__name__: builder(sources)
            for builder in (fact_employee_work, dim_employee, dim_date)
        }
    )
    return spark.sql(_HOURS_BY_WEEKDAY_AND_GENDER)


def overtime_weeks(attendance_df: DataFrame, standard_hours: int = 40) -> DataFrame:
    """Return the Monday-to-Sunday weeks in which an employee's total hours exceed ``standard_hours``."""
    overtime = (col("hours_total") - standard_hours).cast(HOURS_TOTAL)
    return (
        aggregate_weekly_totals(attendance_df)
        .filter(col("hours_total") > standard_hours)
        .withColumn("overtime_hours", overtime)
    )


def weekly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which an employee worked more than 40 hours."""
    return overtime_weeks(read_extract(spark, data_dir, "attendance"))


def trailing_workload(attendance_df: DataFrame, days: int = 28) -> DataFrame:
    """Compute rolling hours and work day counts over the ``days`` calendar days ending on each work day."""
    rolling_window = (
        Window.partitionBy("employee_id").orderBy("day_no").rangeBetween(1 - days, 0)
    )
    rolling_totals = {
        f"hours_{days}d": F.sum("day_hours").over(rolling_window),
        f"days_{days}d": count("*").over(rolling_window),
    }
    return (
        work_days(attendance_df)
        .withColumn("day_no", unix_date("work_date"))
        .withColumns(rolling_totals)
        .drop("day_no")
    )


def rolling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's rolling four-week workload for every day worked."""
    return trailing_workload(read_extract(spark, data_dir, "attendance"))


def update_worker_sketches(table: Table, attendance_df: DataFrame) -> None:
    """Merge attendance records into the stored sketch for each site and month. The update is idempotent.

    Theta sketches are used because their estimate depends only on the set of IDs, whereas a
    HyperLogLog estimate also depends on insertion order.
    """
    sketches_df = (
        drop_null_employee_days(attendance_df)
        .filter(col("location_id").isNotNull())
        .groupBy("location_id", month_start("work_date").alias("month_start"))
        .agg(theta_sketch_agg("employee_id", _SKETCH_BITS).alias("workers"))
    )
    merged_sketch = theta_union_agg("workers", _SKETCH_BITS).alias("workers")
    upsert_with_reducer(
        table, sketches_df, lambda df: df.groupBy(*table.keys).agg(merged_sketch)
    )


def estimate_distinct_workers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct workers per site and month, plus an all-months rollup per site with a null month."""
    rollup_df = sketches_df.groupBy("location_id").agg(
        theta_union_agg("workers", _SKETCH_BITS).alias("workers")
    )
    return sketches_df.unionByName(rollup_df, allowMissingColumns=True).select(
        "location_id",
        "month_start",
        theta_sketch_estimate("workers").alias("worker_estimate"),
    )


def approx_distinct_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct worker count per site, using stored mergeable sketches."""
    table = Database.scratch(spark).table(WORKER_SKETCHES)
    update_worker_sketches(table, read_extract(spark, data_dir, "attendance"))
    return estimate_distinct_workers(table.read())

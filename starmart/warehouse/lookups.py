"""Lookup joins that enrich source rows without deduplicating or filtering them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.operators.joins import join_small_left, join_small_right, skew_join
from starmart.sources.extracts import read_extracts
from starmart.warehouse.records import join_job_asof

_ASSIGNMENT_COLUMNS = ("job_id", "start_date")


def attendance_job_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each attendance record to the job held on its date, handling skew from the shared agency badge."""
    attendance, job_history = read_extracts(
        spark, data_dir, "attendance", "job_history"
    )
    attendance_records = attendance.select("attendance_id", "employee_id", "work_date")
    return join_job_asof(
        attendance_records, job_history, "work_date", _ASSIGNMENT_COLUMNS
    )


def payroll_job_asof_no_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payroll row to the latest job started by its pay date, so pay after termination still has a job."""
    payroll, job_history = read_extracts(
        spark, data_dir, "payroll_transactions", "job_history"
    )
    payment_versions = payroll.select("payroll_id", "employee_id", "pay_date")
    return join_job_asof(
        payment_versions, job_history.drop("end_date"), "pay_date", _ASSIGNMENT_COLUMNS
    )


def join_skewed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join attendance to every version of its employee. Both tables grow, and either may have skewed keys."""
    attendance, employees = read_extracts(spark, data_dir, "attendance", "employees")
    attendance_records = attendance.select(
        "attendance_id", "employee_id", "hours_worked"
    )
    employee_versions = employees.select(
        "employee_id", "department_id", col("recorded_at").alias("entered_at")
    )
    return skew_join(
        attendance_records, employee_versions, "employee_id", "left"
    ).select(*attendance_records.columns, "department_id", "entered_at")


def join_small_left_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each office location row to its attendance records without shuffling attendance."""
    locations, attendance = read_extracts(
        spark, data_dir, "office_locations", "attendance"
    )
    attendance_records = attendance.select("location_id", "attendance_id", "work_date")
    return join_small_left(
        locations.select("location_id", "city"), attendance_records, "location_id"
    )


def join_small_right_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each job assignment to every title its job has had, keeping assignments with no matching job."""
    job_history, jobs = read_extracts(spark, data_dir, "job_history", "jobs")
    assignments = job_history.select("employee_id", "job_id", "start_date")
    joined = join_small_right(
        assignments,
        jobs.select("job_id", "job_title", lit(True).alias("is_matched")),
        "job_id",
    )
    return joined.select(
        *assignments.columns,
        "job_title",
        col("is_matched").isNotNull().alias("is_matched")
    )

"""Builders for the five dimensions. Each builder is lazy and returns one row per key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, initcap, lit, lower, trim, upper

from starmart.functions.dates import parse_date
from starmart.functions.keys import date_key, hash_key
from starmart.sources.source_set import Sources
from starmart.warehouse.records import get_current_values

DETAIL_SOURCES = {
    "employee_personal": ("first_name", "last_name", "gender", "birth_date"),
    "employee_contact": ("email",),
}
EMPLOYEE_SOURCES = ("employees", *DETAIL_SOURCES)

_DETAIL_CLEANERS = {
    "first_name": trim,
    "last_name": trim,
    "gender": upper,
    "birth_date": parse_date,
    "email": lower,
}


def clean_detail(name: str, raw_value: Column) -> Column:
    """Normalize a personal or contact attribute for the employee dimension."""
    return _DETAIL_CLEANERS[name](raw_value.cast("string")).alias(name)


def employee_members(details: DataFrame) -> DataFrame:
    """Build dimension rows from one row of raw details per employee."""
    cleaned_columns = (clean_detail(name, col(name)) for name in _DETAIL_CLEANERS)
    return details.select(
        hash_key("employee_id").alias("employee_hk"), "employee_id", *cleaned_columns
    )


def dim_employee(sources: Sources) -> DataFrame:
    """Return every employee in ``employees`` with their current details, which are null where a source has none.

    All three inputs are deduplicated by id before joining, so the joins can't fan out and
    they reuse the partitioning from the deduplication.
    """
    members = (
        sources.required("employees", "employee_id").select("employee_id").distinct()
    )
    for name, columns in DETAIL_SOURCES.items():
        details = get_current_values(
            sources.optional(name, "employee_id", *columns), "employee_id", *columns
        )
        members = members.join(details, "employee_id", "left")
    return employee_members(members)


def dim_department(sources: Sources) -> DataFrame:
    return _build_label_dimension(
        sources, "departments", "department", "department_name", trim
    )


def dim_job(sources: Sources) -> DataFrame:
    return _build_label_dimension(sources, "jobs", "job", "job_title", trim)


def dim_location(sources: Sources) -> DataFrame:
    return _build_label_dimension(
        sources, "office_locations", "location", "city", initcap
    )


def dim_date(sources: Sources) -> DataFrame:
    """Return the distinct attendance dates, including null; empty if attendance or its ``work_date`` is missing."""
    attendance = sources.optional("attendance")
    if "work_date" not in attendance.columns:
        attendance = attendance.limit(0).withColumn("work_date", lit(None))
    days = attendance.select(
        col("work_date").cast("date").alias("date_value")
    ).distinct()
    return days.select(date_key("date_value").alias("date_key"), "date_value")


def _build_label_dimension(
    sources: Sources,
    table: str,
    entity: str,
    label: str,
    normalize: Callable[[str], Column],
) -> DataFrame:
    key = f"{entity}_id"
    members = get_current_values(sources.required(table, key, label), key, label)
    return members.select(
        hash_key(key).alias(f"{entity}_hk"), normalize(label).alias(label)
    )

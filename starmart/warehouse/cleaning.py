"""Convert manually entered source fields into typed values and keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starmart.functions.dates import parse_date
from starmart.functions.keys import composite_key, date_key
from starmart.functions.numbers import MONEY, or_zero, parse_decimal
from starmart.functions.text import trim_lower, trim_upper
from starmart.sources.extracts import read_extract


def standardize_personal_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize personal records for matching: normalize case, trim, and derive an integer birth date key."""
    return read_extract(spark, data_dir, "employee_personal").select(
        "employee_id",
        trim_upper("gender").alias("gender_code"),
        trim_lower("first_name").alias("first_name_lower"),
        trim_lower("last_name").alias("last_name_lower"),
        date_key(parse_date("birth_date")).alias("birth_key"),
    )


def composite_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a surrogate key and row count for each combination of employee, day and leave type."""
    natural_key = ("employee_id", "work_date", "leave_type")
    row_counts = (
        read_extract(spark, data_dir, "leave_records")
        .groupBy(*natural_key)
        .agg(count("*").alias("row_count"))
    )
    return row_counts.withColumn("leave_hk", composite_key(*natural_key))


def salary_safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each manually entered salary in the job history to a decimal, flagging unparseable values."""
    job_history = read_extract(spark, data_dir, "job_history").select(
        "employee_id", "start_date", "annual_salary"
    )
    return job_history.withColumn(
        "salary", parse_decimal("annual_salary", MONEY)
    ).withColumns(
        {
            "salary_or_zero": or_zero("salary", MONEY),
            "is_rejected": col("annual_salary").isNotNull() & col("salary").isNull(),
        }
    )

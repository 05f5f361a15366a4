"""Payroll audits that flag payments for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, row_number, struct, when

from starmart.functions.keys import hash_key
from starmart.functions.numbers import money
from starmart.operators.dedup import RECORDED_AT
from starmart.operators.joins import salted_join, null_safe_join_condition
from starmart.operators.medians import median_bounds
from starmart.operators.salting import Salting
from starmart.sources.extracts import read_extract, read_extracts
from starmart.storage.scratch import materialize
from starmart.warehouse.records import (
    get_current_values,
    get_current_payments,
    get_regular_payments,
)


def payments_with_employee(
    payroll: DataFrame, employees: DataFrame, *columns: str
) -> DataFrame:
    """Left-join current payments to current employees, adding ``is_listed`` and ``columns`` (null if unmatched)."""
    current_employees = get_current_values(
        employees, "employee_id", *columns
    ).withColumn("is_listed", lit(True))
    payments = get_current_payments(payroll).select(
        "payroll_id", "employee_id", "pay_date", "gross_pay"
    )
    return salted_join(
        payments,
        current_employees,
        "employee_id",
        "left",
        Salting.measure(payroll, "employee_id"),
    )


def find_payments_outside_employment(
    payroll: DataFrame, employees: DataFrame, grace_days: int = 31
) -> DataFrame:
    """Return payments made outside employment, with the reason in ``finding``.

    Final pay within ``grace_days`` of termination is allowed.
    """
    finding = (
        when(col("is_listed").isNull(), "unknown_employee")
        .when(col("pay_date") < col("hire_date"), "before_hire")
        .when(datediff("pay_date", "termination_date") > grace_days, "after_leaving")
    )
    return (
        payments_with_employee(payroll, employees, "hire_date", "termination_date")
        .select(
            "payroll_id",
            "employee_id",
            "pay_date",
            "gross_pay",
            finding.alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )


def payments_outside_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments made to unknown employees, before the hire date or after the termination grace period."""
    return find_payments_outside_employment(
        *read_extracts(spark, data_dir, "payroll_transactions", "employees")
    )


def find_payment_outliers(
    payroll: DataFrame, factor: int = 3, min_payments: int = 5
) -> DataFrame:
    """Return regular payments above ``factor`` times ``usual_pay``, the employee's lower median regular pay."""
    payments = get_regular_payments(payroll).filter(col("employee_id").isNotNull())
    payments = materialize(payments.select("payroll_id", "employee_id", "gross_pay"))
    median_pay = (
        median_bounds(payments, ["employee_id"], "gross_pay")
        .filter(col("value_count") >= min_payments)
        .select("employee_id", col("lower_middle").alias("usual_pay"))
    )
    return (
        salted_join(
            payments,
            median_pay,
            "employee_id",
            "inner",
            Salting.measure(payments, "employee_id"),
        )
        .filter(col("gross_pay") > col("usual_pay") * factor)
        .select(*payments.columns, "usual_pay")
    )


def payroll_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report regular payments far above the employee's median pay, e.g. due to a misplaced decimal point."""
    return find_payment_outliers(read_extract(spark, data_dir, "payroll_transactions"))


def sample_by_department(
    payroll: DataFrame, employees: DataFrame, sample_size: int = 25
) -> DataFrame:
    """Return the first ``sample_size`` payments per department, ordered by hashed id, with ``stratum_size``.

    Stratum sizes are aggregated separately from the ranking so that Spark can apply the per-department
    limit in each task before the shuffle. A count over the window would need every row.
    """
    payments = payments_with_employee(payroll, employees, "department_id")
    payments = materialize(payments.select("payroll_id", "department_id", "gross_pay"))
    hash_window = Window.partitionBy("department_id").orderBy(hash_key("payroll_id"))
    sampled = payments.withColumn("place", row_number().over(hash_window)).filter(
        col("place") <= sample_size
    )
    stratum_sizes = payments.groupBy("department_id").agg(
        count("*").alias("stratum_size")
    )
    return (
        sampled.alias("drawn")
        .join(
            stratum_sizes.alias("sizes"),
            null_safe_join_condition("drawn", "sizes", ["department_id"]),
        )
        .select("payroll_id", "drawn.department_id", "gross_pay", "stratum_size")
    )


def payroll_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a payment sample, stratified by department, that an auditor can reproduce from the ids alone."""
    return sample_by_department(
        *read_extracts(spark, data_dir, "payroll_transactions", "employees")
    )


def corrected_payments(payroll: DataFrame) -> DataFrame:
    """Return payments whose gross pay or tax, rounded to cents, differs between the first and current versions.

    The first version is the earliest recorded row. Ties go to the row that sorts highest, matching
    what a load would have selected at the time.
    """
    sort_columns = [
        RECORDED_AT,
        *(name for name in payroll.columns if name not in ("payroll_id", RECORDED_AT)),
    ]
    negated_time = (lit("1970-01-01").cast("timestamp_ntz") - col(RECORDED_AT)).alias(
        "earliness"
    )
    amounts = (
        money(col(version)[amount_column]).alias(f"{version}_{label}")
        for amount_column, label in (("gross_pay", "gross"), ("tax_amount", "tax"))
        for version in ("first", "current")
    )
    days_later = datediff(
        *(col(version)[RECORDED_AT].cast("date") for version in ("current", "first"))
    )
    return (
        payroll.groupBy("payroll_id")
        .agg(
            F.max(struct(negated_time, *sort_columns)).alias("first"),
            F.max(struct(*sort_columns)).alias("current"),
        )
        .select(
            "payroll_id",
            "current.employee_id",
            *amounts,
            days_later.alias("days_later"),
        )
        .filter("NOT (first_gross <=> current_gross AND first_tax <=> current_tax)")
    )


def payroll_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrections that an append-only payroll fact would miss if loaded between the two versions."""
    return corrected_payments(read_extract(spark, data_dir, "payroll_transactions"))

"""Reports on the management and department hierarchies, which may contain orphans or cycles in the source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.functions.numbers import HOURS_TOTAL, MONEY_TOTAL, or_zero
from starmart.operators.hierarchy import subtree_totals, resolve_roots
from starmart.sources.extracts import read_extract, read_extracts
from starmart.warehouse.records import (
    get_current_values,
    get_current_payments,
    aggregate_weekly_totals,
)


def reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's management chain to its root, flagging broken chains and cycles."""
    managers = get_current_values(
        read_extract(spark, data_dir, "employees"), "employee_id", "manager_id"
    )
    return resolve_roots(managers, "employee_id", "manager_id")


def team_totals(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Compute each manager's direct report count and total team size and hours, excluding the manager."""
    current_employees = get_current_values(employees, "employee_id", "manager_id")
    employee_hours = (
        aggregate_weekly_totals(attendance)
        .groupBy("employee_id")
        .agg(F.sum("hours_total").alias("hours"))
    )
    nodes = current_employees.join(employee_hours, "employee_id", "left").withColumns(
        {"people": lit(1).cast("bigint"), "hours": or_zero("hours", HOURS_TOTAL)}
    )
    direct_report_counts = (
        current_employees.filter(col("manager_id") != col("employee_id"))
        .groupBy("manager_id")
        .agg(count("*").alias("direct_reports"))
    )
    teams = subtree_totals(
        nodes, "employee_id", "manager_id", ["people", "hours"]
    ).select(
        col("employee_id").alias("manager_id"),
        (col("tree_people") - 1).alias("team_size"),
        (col("tree_hours") - col("own_hours")).cast(HOURS_TOTAL).alias("team_hours"),
    )
    return direct_report_counts.join(teams, "manager_id")


def manager_team_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headcount and hours worked, rolled up the hierarchy to each manager."""
    return team_totals(*read_extracts(spark, data_dir, "employees", "attendance"))


def department_costs(
    departments: DataFrame, employees: DataFrame, payroll: DataFrame
) -> DataFrame:
    """Compute each department's own gross pay, and the department count and gross pay of its subtree."""
    department_pay = (
        get_current_payments(payroll)
        .groupBy("employee_id")
        .agg(F.sum("gross_pay").alias("gross"))
        .join(
            get_current_values(employees, "employee_id", "department_id"), "employee_id"
        )
        .groupBy("department_id")
        .agg(F.sum("gross").alias("gross"))
    )
    nodes = (
        get_current_values(departments, "department_id", "parent_department_id")
        .join(department_pay, "department_id", "left")
        .withColumns(
            {"units": lit(1).cast("bigint"), "gross": or_zero("gross", MONEY_TOTAL)}
        )
    )
    return subtree_totals(
        nodes, "department_id", "parent_department_id", ["units", "gross"]
    ).select(
        "department_id",
        col("tree_units").alias("unit_count"),
        "own_gross",
        "tree_gross",
    )


def department_tree_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's own payroll and its total including all descendants."""
    return department_costs(
        *read_extracts(
            spark, data_dir, "departments", "employees", "payroll_transactions"
        )
    )

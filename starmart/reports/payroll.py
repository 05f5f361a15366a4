"""Reports on payroll cost, cost allocation and pay distribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    grouping_id,
    percentile_approx,
    rank,
    row_number,
    when,
    year,
    zeroifnull,
)

from starmart.functions.dates import month_start
from starmart.functions.numbers import HOURS_TOTAL, MONEY_TOTAL, ratio, sum_or_zero
from starmart.functions.text import trim_lower, trim_upper
from starmart.operators.asof import LookupPlan, join_timelines
from starmart.operators.medians import median_bounds
from starmart.operators.running import SumBefore, scan_groups
from starmart.operators.salting import Salting
from starmart.sources.extracts import read_extract, read_extracts
from starmart.warehouse.records import (
    get_current_values,
    select_job_assignments,
    build_job_timeline,
    get_current_payments,
    get_regular_payments,
    aggregate_daily_site_hours,
    aggregate_weekly_totals,
)

AMOUNTS = ("gross_pay", "tax_amount", "net_pay")
PERCENTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}

_EMPLOYEE_MONTH = ["employee_id", "month_start"]
_YEAR_TO_DATE = {
    "gross_ytd": "gross_pay",
    "tax_ytd": "tax_amount",
    "net_ytd": "net_pay",
}


def cost_cube(payroll: DataFrame, employees: DataFrame) -> DataFrame:
    """Build a cube of payment counts and amounts by department, site and month.

    ``total_mask`` is a bitmask of the rolled-up dimensions: 4 for department, 2 for site and 1 for month. Payments
    are pre-aggregated by employee before the join, and by dimension before the cube expands its input eightfold.
    """
    dimensions = ("department_id", "location_id", "month_start")
    measures = ("payment_count", *AMOUNTS)
    employee_totals = (
        get_current_payments(payroll)
        .groupBy("employee_id", month_start("pay_date").alias("month_start"))
        .agg(
            count("*").alias("payment_count"),
            *(F.sum(name).alias(name) for name in AMOUNTS),
        )
    )
    base_totals = (
        employee_totals.join(
            get_current_values(employees, "employee_id", *dimensions[:2]),
            "employee_id",
            "left",
        )
        .groupBy(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    cube = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("total_mask"),
        F.sum("payment_count").alias("payment_count"),
        *(sum_or_zero(name, MONEY_TOTAL).alias(name) for name in AMOUNTS),
    )
    return cube.select("total_mask", *dimensions, *measures)


def payroll_cost_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payroll by department, site and month, with all subtotals and the grand total."""
    return cost_cube(
        *read_extracts(spark, data_dir, "payroll_transactions", "employees")
    )


def year_to_date(payroll: DataFrame, salting: Salting | None = None) -> DataFrame:
    """Compute the employee's year-to-date totals for each payment, accumulated in pay date and payroll ID order."""
    payments = get_current_payments(payroll).dropna(subset=["employee_id", "pay_date"])
    payments = payments.select(
        "payroll_id",
        "employee_id",
        "pay_date",
        year("pay_date").alias("pay_year"),
        *AMOUNTS,
    )
    with_prior_totals = scan_groups(
        payments,
        ["employee_id", "pay_year"],
        ["pay_date", "payroll_id"],
        {
            ytd_col: SumBefore(amount_col)
            for ytd_col, amount_col in _YEAR_TO_DATE.items()
        },
        Salting.measure(payroll, "employee_id") if salting is None else salting,
    )
    ytd_exprs = (
        (col(ytd_col) + zeroifnull(amount_col)).cast(MONEY_TOTAL).alias(ytd_col)
        for ytd_col, amount_col in _YEAR_TO_DATE.items()
    )
    return with_prior_totals.select("payroll_id", "employee_id", "pay_date", *ytd_exprs)


def payroll_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payment with the year-to-date gross, tax and net totals shown on its payslip."""
    return year_to_date(read_extract(spark, data_dir, "payroll_transactions"))


def hourly_cost(
    payroll: DataFrame, attendance: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute gross pay, hours and cost per hour by department and month.

    The two fact tables are unioned rather than joined to avoid fan-out.
    """
    payments = get_current_payments(payroll).filter(col("pay_date").isNotNull())
    payments = payments.select(
        "employee_id", month_start("pay_date").alias("month_start"), "gross_pay"
    )
    employee_hours = aggregate_weekly_totals(
        attendance, month_start("work_date").alias("month_start")
    )
    return (
        payments.unionByName(employee_hours, allowMissingColumns=True)
        .groupBy(*_EMPLOYEE_MONTH)
        .agg(F.sum("gross_pay").alias("gross_pay"), F.sum("hours_total").alias("hours"))
        .join(
            get_current_values(employees, "employee_id", "department_id"),
            "employee_id",
            "left",
        )
        .groupBy("department_id", "month_start")
        .agg(
            sum_or_zero("gross_pay", MONEY_TOTAL).alias("gross_pay"),
            sum_or_zero("hours", HOURS_TOTAL).alias("hours_total"),
        )
        .withColumn("cost_per_hour", ratio("gross_pay", "hours_total"))
    )


def labour_cost_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labour cost per hour worked by department and month."""
    return hourly_cost(
        *read_extracts(
            spark, data_dir, "payroll_transactions", "attendance", "employees"
        )
    )


def allocate_to_sites(payroll: DataFrame, attendance: DataFrame) -> DataFrame:
    """Allocate each employee's monthly gross pay to sites pro rata by hours, preserving the total to the cent.

    Shares are truncated toward zero by integer division, and the site with the most hours receives the
    remainder. Pay with no matching hours is allocated to a null site.
    """
    monthly_pay = (
        get_current_payments(payroll)
        .dropna(subset=["employee_id", "pay_date", "gross_pay"])
        .groupBy("employee_id", month_start("pay_date").alias("month_start"))
        .agg((F.sum("gross_pay") * 100).cast("decimal(24,0)").alias("pay_cents"))
    )
    site_hours = (
        aggregate_daily_site_hours(attendance)
        .groupBy(
            "employee_id", month_start("work_date").alias("month_start"), "location_id"
        )
        .agg(F.sum((col("site_hours") * 1000).cast("bigint")).alias("weight"))
    )
    rank_window = Window.partitionBy(*_EMPLOYEE_MONTH).orderBy(
        desc("weight"), "location_id"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remainder = when(
        row_number().over(rank_window) == 1,
        col("pay_cents") - F.sum("share").over(total_window),
    )
    allocated_pay = (col("share") + zeroifnull(remainder)) / 100
    return (
        monthly_pay.join(site_hours, _EMPLOYEE_MONTH, "left")
        .withColumn("total_weight", F.sum("weight").over(total_window))
        .withColumn("share", zeroifnull(expr("pay_cents * weight DIV total_weight")))
        .select(
            *_EMPLOYEE_MONTH,
            "location_id",
            allocated_pay.cast(MONEY_TOTAL).alias("allocated_pay"),
        )
    )


def payroll_site_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's monthly pay, allocated to the sites where the hours were worked."""
    return allocate_to_sites(
        *read_extracts(spark, data_dir, "payroll_transactions", "attendance")
    )


def median_pay_gap(
    payroll: DataFrame, personal: DataFrame, job_history: DataFrame
) -> DataFrame:
    """Compute the count and exact median of regular payments to women and to men, by job as of the pay date."""
    genders = get_current_values(personal, "employee_id", "gender").withColumn(
        "gender", trim_upper("gender")
    )
    payments = join_timelines(
        get_regular_payments(payroll).select("employee_id", "pay_date", "gross_pay"),
        [genders, build_job_timeline(job_history)],
        "employee_id",
        "pay_date",
        LookupPlan.measure(
            "employee_id",
            [personal.select(*genders.columns), select_job_assignments(job_history)],
            payroll,
        ),
    )
    payments = payments.filter(col("gender").isin("F", "M") & col("job_id").isNotNull())
    median = ((col("lower_middle") + col("upper_middle")) / 2).cast("double")
    gender_filters = {suffix: col("gender") == suffix.upper() for suffix in ("f", "m")}
    return (
        median_bounds(payments, ["job_id", "gender"], "gross_pay")
        .groupBy("job_id")
        .agg(
            *(
                sum_or_zero(when(cond, col("value_count"))).alias(f"payments_{s}")
                for s, cond in gender_filters.items()
            ),
            *(
                F.max(when(cond, median)).alias(f"median_{s}")
                for s, cond in gender_filters.items()
            ),
        )
        .withColumn("pay_ratio", ratio("median_f", "median_m"))
    )


def pay_gap_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gender pay gap for each job, based on median regular payments."""
    return median_pay_gap(
        *read_extracts(
            spark, data_dir, "payroll_transactions", "employee_personal", "job_history"
        )
    )


def top_earners(payroll: DataFrame, employees: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` earners in ``employees`` by gross pay per department and year, including ties."""
    rank_window = Window.partitionBy("department_id", "pay_year").orderBy(
        desc("gross_total")
    )
    return (
        get_current_payments(payroll)
        .dropna(subset=["pay_date", "gross_pay"])
        .groupBy("employee_id", year("pay_date").alias("pay_year"))
        .agg(F.sum("gross_pay").alias("gross_total"))
        .join(
            get_current_values(employees, "employee_id", "department_id"), "employee_id"
        )
        .select(
            "department_id",
            "pay_year",
            "employee_id",
            "gross_total",
            rank().over(rank_window).alias("pay_rank"),
        )
        .filter(col("pay_rank") <= top_n)
    )


def top_earners_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten highest-paid employees per department and year."""
    return top_earners(
        *read_extracts(spark, data_dir, "payroll_transactions", "employees")
    )


def pay_percentiles(payroll: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate gross pay percentiles by pay type and month, with a relative rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx("gross_pay", list(PERCENTILES.values()), accuracy)
    return (
        get_current_payments(payroll)
        .dropna(subset=["pay_date", "gross_pay"])
        .groupBy(
            trim_lower("pay_type").alias("pay_type"),
            month_start("pay_date").alias("month_start"),
        )
        .agg(count("*").alias("payment_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def approx_pay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate pay percentiles by pay type and month for salary benchmarking."""
    return pay_percentiles(read_extract(spark, data_dir, "payroll_transactions"))

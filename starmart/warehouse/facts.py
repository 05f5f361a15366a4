"""Build the work and payroll fact tables. Each builder returns one row per key.

IDs remain eight-byte integers through the shuffles and are hashed last.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from starmart.functions.dates import month_start
from starmart.functions.keys import date_key, hash_key, pending_key, with_hashed_keys
from starmart.functions.numbers import (
    HOURS,
    HOURS_TOTAL,
    MONEY_TOTAL,
    hours,
    or_zero,
    sum_or_zero,
)
from starmart.operators.asof import (
    LookupPlan,
    join_timelines,
    aggregate_and_join_timelines,
    build_timeline,
)
from starmart.operators.dedup import RECORDED_AT, deduplicate_by_max
from starmart.operators.salting import NO_SALT, Salting
from starmart.operators.sizing import estimate_task_count, with_write_tasks
from starmart.sources.source_set import Sources, union_tables
from starmart.warehouse.records import (
    EMPLOYEE_DAY,
    distinct_ids,
    select_job_assignments,
    build_job_timeline,
    nullify_unknown_keys,
    get_current_payments,
    aggregate_weekly_totals,
    drop_null_employee_days,
)

WORK_SOURCES = ("attendance", "employees", "leave_records", "job_history", "jobs")
PAYROLL_STAR_SOURCES = (
    "payroll_transactions",
    "employees",
    "job_history",
    "jobs",
    "departments",
    "office_locations",
)


@dataclass(frozen=True)
class Staffing:
    """Known employee IDs, the timeline of assignments to known jobs, and the source rows for both."""

    listed: DataFrame
    jobs_held: DataFrame
    histories: tuple[DataFrame, ...]

    @classmethod
    def of(cls, sources: Sources, jobs: DataFrame | None = None) -> "Staffing":
        """Build the lookups. ``jobs`` may supply one row per known job, with extra fixed-width timeline columns."""
        employee_ids = sources.required("employees", "employee_id").select(
            "employee_id"
        )
        assignments = select_job_assignments(
            sources.optional("job_history", "employee_id", "job_id", "start_date")
        )
        known_jobs = (
            _get_distinct_ids(sources, "jobs", "job_id") if jobs is None else jobs
        )
        job_timeline = nullify_unknown_keys(
            build_job_timeline(assignments), known_jobs, "job_id"
        )
        return cls(
            distinct_ids(employee_ids, "employee_id", "is_listed"),
            job_timeline,
            (employee_ids, assignments),
        )


def union_attendance_and_leave(attendance: DataFrame, leave: DataFrame) -> DataFrame:
    """Union attendance and leave records, flagging attendance rows with ``attended``."""
    work_date = col("work_date").cast("date").alias("work_date")
    attendance_rows = attendance.select(
        "employee_id",
        work_date,
        hours("hours_worked").alias("hours_worked"),
        lit(True).alias("attended"),
    )
    leave_rows = drop_null_employee_days(
        leave.select(
            "employee_id", work_date, or_zero("leave_hours", HOURS).alias("leave_hours")
        )
    )
    return attendance_rows.unionByName(leave_rows, allowMissingColumns=True)


def aggregate_attended_days(entries: DataFrame) -> DataFrame:
    """Return the maximum work and leave hours per employee and attended day, treating null keys as equal.

    Aggregating the output of :func:`union_attendance_and_leave` replaces a join. It needs a single
    shuffle and reduces even heavily skewed employee IDs to one row per day before any lookup.
    """
    return _aggregate_max_hours(entries.groupBy(*EMPLOYEE_DAY))


def _aggregate_max_hours(days: GroupedData, by_sorting: bool = False) -> DataFrame:
    # Spark can't update a struct in a hash aggregation buffer, so max(struct) forces a sort aggregate.
    attended = (
        F.max(struct("attended"))["attended"] if by_sorting else F.max("attended")
    )
    return (
        days.agg(
            F.max("hours_worked").alias("hours_worked"),
            or_zero(F.max("leave_hours"), HOURS).alias("leave_hours"),
            attended.alias("attended"),
        )
        .filter("attended")
        .drop("attended")
    )


def build_work_days(
    entries: DataFrame, staffing: Staffing, plan: LookupPlan
) -> DataFrame:
    """Build the work fact with natural keys from the output of :func:`union_attendance_and_leave`.

    Unmatched employees all get a null ID, so they are deduplicated to one row per day, keeping the
    maximum by job hash key, hours worked and leave hours. Only their rows need this extra shuffle.
    """
    # Repartitioned rows are not pre-aggregated. One sort serves both grouping and lookup, avoiding two hash tables.
    aggregate_hours = partial(_aggregate_max_hours, by_sorting=bool(plan.tasks))
    plan = plan.for_grouping(entries, "employee_id")
    work_days = aggregate_and_join_timelines(
        entries,
        aggregate_hours,
        [staffing.listed, staffing.jobs_held],
        *EMPLOYEE_DAY,
        plan,
    )
    # The generator blocks predicate pushdown, so both branches keep the same plan and reuse its scans and shuffles.
    work_days = work_days.withColumn(
        "is_listed", explode(array(col("is_listed").isNotNull()))
    )
    matched = work_days.filter("is_listed").drop("is_listed")
    unmatched = work_days.filter("NOT is_listed")
    if plan.tasks and plan.method != "sort":
        # These plans reuse only unaggregated rows, so filter to unmatched rows first to avoid sorting all rows twice.
        unmatched = aggregate_and_join_timelines(
            entries,
            aggregate_hours,
            [staffing.jobs_held],
            *EMPLOYEE_DAY,
            plan,
            staffing.listed,
        )
    dedup_candidates = unmatched.select(
        hash_key("job_id").alias("job_hk"), *matched.drop("employee_id").columns
    )
    return matched.unionByName(
        deduplicate_by_max(dedup_candidates, ["work_date"]).drop("job_hk"),
        allowMissingColumns=True,
    )


def build_employee_work(
    sources: Sources, salting: Salting = NO_SALT, jobs: DataFrame | None = None
) -> DataFrame:
    """Build the work fact with unhashed ``employee_id`` and ``job_id``, plus any columns from ``jobs``."""
    return build_work_days(*_prepare_work_inputs(sources, salting, jobs))


def _prepare_work_inputs(
    sources: Sources,
    salting: Salting,
    jobs: DataFrame | None = None,
    counts: Mapping[str, int] | None = None,
) -> tuple[DataFrame, Staffing, LookupPlan]:
    attendance = sources.required("attendance", *EMPLOYEE_DAY, "hours_worked")
    leave = sources.optional("leave_records", *EMPLOYEE_DAY, "leave_hours")
    staffing = Staffing.of(sources, jobs)
    entries = union_attendance_and_leave(attendance, leave)
    num_tasks = estimate_task_count(
        entries,
        counts["attendance"] + counts.get("leave_records", 0) if counts else None,
    )
    plan = replace(
        LookupPlan.measure("employee_id", staffing.histories),
        salting=salting,
        tasks=num_tasks,
    )
    return entries, staffing, plan


def with_pending_work_keys(work_days: DataFrame) -> DataFrame:
    return work_days.select(
        "work_date",
        pending_key("employee_id", "employee_hk"),
        pending_key("job_id", "job_hk"),
        "hours_worked",
        "leave_hours",
    )


def prepare_work_days_for_write(
    entries: DataFrame, staffing: Staffing, plan: LookupPlan
) -> DataFrame:
    """Return :func:`build_work_days` rows with pending keys and write parallelism set to the plan's task count."""
    return with_write_tasks(
        with_pending_work_keys(build_work_days(entries, staffing, plan)), plan.tasks
    )


def work_to_store(
    sources: Sources,
    salting: Salting = NO_SALT,
    counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the rows of :func:`fact_employee_work` with key hashing deferred until write time.

    Pass the row ``counts`` of all sources, if known, to avoid a scan. They only affect the task count.
    """
    return prepare_work_days_for_write(
        *_prepare_work_inputs(sources, salting, counts=counts)
    )


def fact_employee_work(sources: Sources, salting: Salting = NO_SALT) -> DataFrame:
    """Return hours worked, leave hours and the assigned job per employee and attended day.

    Hours are not summed, and leave on a day without attendance produces no row. Leave hours default
    to zero without leave records, and the job key is null without job history or jobs.
    """
    return with_hashed_keys(work_to_store(sources, salting))


def with_payroll_keys(payments: DataFrame) -> DataFrame:
    return with_hashed_keys(_with_pending_payroll_keys(payments))


def _with_pending_payroll_keys(payments: DataFrame) -> DataFrame:
    return payments.select(
        pending_key("payroll_id", "payroll_fact_hk"),
        "payroll_id",
        "gross_pay",
        "tax_amount",
        "net_pay",
    )


def payroll_to_store(sources: Sources) -> DataFrame:
    """Return the rows of :func:`fact_payroll` with key hashing deferred until write time."""
    payroll = sources.required(
        "payroll_transactions", "payroll_id", "gross_pay", "tax_amount"
    )
    return _with_pending_payroll_keys(get_current_payments(payroll))


def fact_payroll(sources: Sources) -> DataFrame:
    """Return gross pay, tax and net pay for the current version of each payment."""
    return with_hashed_keys(payroll_to_store(sources))


def build_payroll_star(sources: Sources) -> DataFrame:
    """Return net pay with keys to all five dimensions, resolving job, department and location as of the pay date.

    The three lookups on ``employee_id`` shuffle the payments at most once.
    """
    payroll = sources.required(
        "payroll_transactions", "payroll_id", "employee_id", "pay_date"
    )
    employee_columns = ("employee_id", "department_id", "location_id", RECORDED_AT)
    employee_history = sources.required("employees", *employee_columns).select(
        *employee_columns
    )
    employee_timeline = build_timeline(
        employee_history.withColumn("entered_on", col(RECORDED_AT).cast("date")),
        "employee_id",
        start="entered_on",
        end=None,
        values=[RECORDED_AT, "department_id", "location_id"],
    ).drop(RECORDED_AT)
    for table, key in (
        ("departments", "department_id"),
        ("office_locations", "location_id"),
    ):
        employee_timeline = nullify_unknown_keys(
            employee_timeline, _get_distinct_ids(sources, table, key), key
        )

    staffing = Staffing.of(sources)
    enriched_payments = join_timelines(
        get_current_payments(payroll).select(
            "payroll_id", "employee_id", "pay_date", "net_pay"
        ),
        [staffing.listed, staffing.jobs_held, employee_timeline],
        "employee_id",
        "pay_date",
        LookupPlan.measure(
            "employee_id", [*staffing.histories, employee_history], payroll
        ),
    )
    return enriched_payments.select(
        "payroll_id",
        date_key("pay_date").alias("date_key"),
        when(col("is_listed"), hash_key("employee_id")).alias("employee_hk"),
        *(
            hash_key(f"{entity}_id").alias(f"{entity}_hk")
            for entity in ("job", "department", "location")
        ),
        "net_pay",
    )


def aggregate_employee_months(sources: Sources) -> DataFrame:
    """Aggregate days and hours worked, leave hours and gross pay per employee ID and month with activity.

    Unlike the work fact, this includes leave-only days and keeps separate rows for unmatched employees.
    """
    leave_days = (
        drop_null_employee_days(
            sources.optional("leave_records", *EMPLOYEE_DAY, "leave_hours")
        )
        .groupBy(*EMPLOYEE_DAY)
        .agg(hours(F.max("leave_hours")).alias("leave_hours"))
    )
    payments = get_current_payments(sources.optional("payroll_transactions")).dropna(
        subset=["employee_id", "pay_date"]
    )
    activity = [
        aggregate_weekly_totals(
            sources.optional("attendance"),
            month_start("work_date").alias("month_start"),
        ),
        leave_days.withColumn("month_start", month_start("work_date")),
        payments.select(
            "employee_id", month_start("pay_date").alias("month_start"), "gross_pay"
        ),
    ]
    return (
        union_tables(activity)
        .groupBy("employee_id", "month_start")
        .agg(
            sum_or_zero("work_days").alias("work_days"),
            sum_or_zero("hours_total", HOURS_TOTAL).alias("hours_worked"),
            sum_or_zero("leave_hours", HOURS_TOTAL).alias("leave_hours"),
            sum_or_zero("gross_pay", MONEY_TOTAL).alias("gross_pay"),
        )
        .select(hash_key("employee_id").alias("employee_hk"), "*")
        .drop("employee_id")
    )


def _get_distinct_ids(sources: Sources, table: str, key: str) -> DataFrame:
    return sources.optional(table, key).select(key).distinct()

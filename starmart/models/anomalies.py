"""Score time-clock readings for anomalies so that likely errors are reviewed first.

Daily hours, with any leave added back, are compared with the employee, job and site baselines. The score
is a weighted mean of the three absolute z-scores, so a score of 3 is already rare. Invalid readings
score at least ``IMPOSSIBLE_SCORE``.

An id with many readings per day is treated as a shared badge. Its readings aren't one person's running
total, so each is scored independently against the badge's per-reading baseline, with no leave adjustment.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from starmart.operators.joins import join_small_right, salted_join
from starmart.operators.salting import Salting
from starmart.sources.extracts import read_extracts
from starmart.storage.scratch import materialize
from starmart.warehouse.facts import aggregate_attended_days, union_attendance_and_leave
from starmart.warehouse.records import (
    EMPLOYEE_DAY,
    drop_null_employee_days,
    join_job_asof,
)

IMPOSSIBLE_SCORE = 10.0

_WEIGHTS = {"employee": 0.6, "job": 0.25, "site": 0.15}
_MIN_DAYS = 5
_MIN_SPREAD_HOURS = 0.25
_MAX_OWN_READINGS_A_DAY = 3
_MAX_DAY_HOURS = 24
_MAX_ENTRY_LAG_DAYS = 366


def with_baselines(
    attendance: DataFrame, leave: DataFrame, job_history: DataFrame
) -> DataFrame:
    """Add a baseline struct per scope to each reading, plus ``day_hours`` and ``leave_hours`` for non-shared ids."""
    is_shared = col("is_shared").isNotNull()
    masked_hours = {
        name: when(~is_shared, col(name)) for name in ("hours_worked", "leave_hours")
    }
    day_total = (col("hours_worked") + greatest("leave_hours", lit(0))).cast("double")
    days = aggregate_attended_days(
        union_attendance_and_leave(drop_null_employee_days(attendance), leave)
    )
    days = join_job_asof(days, job_history, "work_date", one_per_day=True)
    days = days.join(_shared_badges(attendance), "employee_id", "left").withColumns(
        masked_hours
    )
    employee_baseline = coalesce(
        "badge", _baseline(day_total, Window.partitionBy("employee_id"))
    )
    days = materialize(
        days.withColumn("employee", employee_baseline).drop("badge", "is_shared")
    )
    job_baselines = materialize(
        days.groupBy("job_id").agg(_baseline(day_total).alias("job"))
    )
    days = join_small_right(days, job_baselines, "job_id").withColumnRenamed(
        "hours_worked", "day_hours"
    )

    site_baselines = attendance.groupBy("location_id").agg(
        _baseline(col("hours_worked").cast("double")).alias("site")
    )
    readings = join_small_right(
        attendance.drop("note"), materialize(site_baselines), "location_id"
    )
    return salted_join(
        readings, days, EMPLOYEE_DAY, "left", Salting.measure(attendance, "employee_id")
    )


def score_readings(
    attendance: DataFrame, leave: DataFrame, job_history: DataFrame
) -> DataFrame:
    """Return each reading with ``expected_hours``, ``anomaly_score`` and, for scores of 3 or more, a ``reason``."""
    hours_worked = col("hours_worked").cast("double")
    leave_hours = greatest("leave_hours", lit(0)).cast("double")
    # Interim readings are expected to be below the daily total, so only positive deviations are penalized.
    is_interim = col("hours_worked") + 0.01 < col("day_hours")

    def compute_abs_z_score(scope: str) -> Column:
        z_score = (hours_worked + leave_hours - col(f"{scope}.mean")) / col(
            f"{scope}.spread"
        )
        return when(is_interim & (z_score < 0), 0.0).otherwise(F.abs(z_score))

    entry_lag = datediff(col("recorded_at").cast("date"), "work_date")
    validation_error = (
        when(hours_worked.isNull(), "no hours")
        .when((hours_worked <= 0) | (hours_worked > _MAX_DAY_HOURS), "impossible hours")
        .when(col("employee_id").isNull(), "no employee")
        .when(
            entry_lag.isNull() | ~entry_lag.between(-1, _MAX_ENTRY_LAG_DAYS),
            "implausible date",
        )
    )
    scored = with_baselines(attendance, leave, job_history).withColumns(
        {
            "fault": validation_error,
            "unusual": zeroifnull(
                _weighted_mean(
                    {scope: compute_abs_z_score(scope) for scope in _WEIGHTS}
                )
            ),
            "usual_hours": coalesce(*(f"{scope}.mean" for scope in _WEIGHTS)),
        }
    )
    return scored.select(
        "attendance_id",
        *EMPLOYEE_DAY,
        "hours_worked",
        (col("usual_hours") - least("usual_hours", leave_hours)).alias(
            "expected_hours"
        ),
        greatest("unusual", when(col("fault").isNotNull(), IMPOSSIBLE_SCORE)).alias(
            "anomaly_score"
        ),
        coalesce("fault", when(col("unusual") >= 3, "unusual hours")).alias("reason"),
    )


def attendance_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every time-clock reading by its deviation from the employee, job and site baselines."""
    return score_readings(
        *read_extracts(spark, data_dir, "attendance", "leave_records", "job_history")
    )


def _shared_badges(attendance: DataFrame) -> DataFrame:
    """Return the ids with too many distinct readings per day for one person, each with its ``badge`` baseline."""
    readings_per_day = approx_count_distinct("attendance_id") / approx_count_distinct(
        "work_date"
    )
    badge_baseline = _baseline(col("hours_worked").cast("double"))
    by_employee = drop_null_employee_days(attendance).groupBy("employee_id")
    is_shared = readings_per_day > _MAX_OWN_READINGS_A_DAY
    return by_employee.agg(
        is_shared.alias("is_shared"), badge_baseline.alias("badge")
    ).filter("is_shared")


def _baseline(hours: Column, window: WindowSpec | None = None) -> Column:
    """Return the ``mean`` and ``spread`` of a group's valid hours, or null if there are too few observations."""
    valid_hours = when((hours > 0) & (hours <= _MAX_DAY_HOURS), hours)
    count, mean, stddev = (
        agg_func(valid_hours).over(window) if window else agg_func(valid_hours)
        for agg_func in (F.count, avg, stddev_pop)
    )
    spread = greatest(stddev, lit(_MIN_SPREAD_HOURS))
    return when(count >= _MIN_DAYS, struct(mean.alias("mean"), spread.alias("spread")))


def _weighted_mean(values: dict[str, Column]) -> Column:
    """Compute the weighted mean over the scopes that have a baseline."""
    weighted_sum = sum(
        zeroifnull(value) * _WEIGHTS[scope] for scope, value in values.items()
    )
    total_weight = sum(
        col(scope).isNotNull().cast("double") * _WEIGHTS[scope] for scope in values
    )
    return try_divide(weighted_sum, total_weight)

"""Predict the probability that an employee leaves within the next quarter.

The model is trained on point-in-time snapshots. For each of several past quarter starts, features are
built for active employees using only data recorded by then, and the label is whether the employee left
during that quarter. Current employees are scored using the same feature logic.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    inline,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.dates import explode_dates, start_of_day
from starmart.models.features import to_category_label, clamp
from starmart.operators.dedup import RECORDED_AT, deduplicate_latest
from starmart.operators.joins import join_small_right
from starmart.periods import RUN_DATE, add_months
from starmart.sources.extracts import read_sources
from starmart.sources.source_set import Sources
from starmart.storage.scratch import materialize, new_folder
from starmart.warehouse.records import (
    EMPLOYEE_DAY,
    get_current_values,
    drop_null_employee_days,
)

HORIZON_MONTHS = 3
LAST_QUARTER_START = add_months(RUN_DATE, -HORIZON_MONTHS)
TRAINING_QUARTERS = 2
ACTIVITY_DAYS = 365

_EMPLOYMENT_TYPES = ("casual", "parttime", "shift")
_FEATURES = (
    "workload",
    "sick_share",
    "log_tenure",
    "log_idle_days",
    *(f"is_{emp_type}" for emp_type in _EMPLOYMENT_TYPES),
)
_SNAPSHOT_KEY = ["snapshot", "employee_id"]


def snapshot_features(
    sources: Sources, snapshot_dates: Sequence[date], activity_days: int = ACTIVITY_DAYS
) -> DataFrame:
    """Build features per snapshot date and active employee with no termination date, from rows recorded earlier.

    ``workload`` is the employee's average daily hours relative to peers with the same employment type.
    """
    active_employees = (
        deduplicate_latest(
            _as_of_snapshots(sources.required("employees"), snapshot_dates),
            *_SNAPSHOT_KEY,
        )
        .filter((col("hire_date") < col("snapshot")) & col("termination_date").isNull())
        .select(
            *_SNAPSHOT_KEY,
            to_category_label("employment_type").alias("kind"),
            "hire_date",
        )
    )
    activity = materialize(
        active_employees.join(
            _activity(sources, snapshot_dates, activity_days), _SNAPSHOT_KEY, "left"
        )
    )
    activity = activity.withColumn(
        "peers", concat_ws(" ", col("snapshot").cast("string"), "kind")
    )
    peer_averages = materialize(
        activity.groupBy("peers").agg(avg("day_hours").alias("peer_hours"))
    )
    sick_days = zeroifnull("sick_days")
    observed_days = zeroifnull("seen_days")
    return join_small_right(activity, peer_averages, "peers").select(
        *_SNAPSHOT_KEY,
        clamp(coalesce(col("day_hours") / col("peer_hours"), lit(1.0)), 0.7, 1.3).alias(
            "workload"
        ),
        # Smooth with a 30-day prior at a typical rate, so one sick day in the first week has little effect.
        ((sick_days + 0.6) / (observed_days + 30)).alias("sick_share"),
        log1p(datediff("snapshot", "hire_date")).alias("log_tenure"),
        log(
            clamp(datediff("snapshot", coalesce("last_seen", "hire_date")), 7, 90)
        ).alias("log_idle_days"),
        *(
            (col("kind") == emp_type).cast("double").alias(f"is_{emp_type}")
            for emp_type in _EMPLOYMENT_TYPES
        ),
    )


def fit_attrition_model(features: DataFrame, employees: DataFrame) -> PipelineModel:
    """Fit a logistic regression on snapshots whose label quarter is fully covered by ``employees``."""
    left_in_horizon = col("termination_date") < F.add_months("snapshot", HORIZON_MONTHS)
    examples = features.join(
        get_current_values(employees, "employee_id", "termination_date"), "employee_id"
    ).select(
        *_FEATURES,
        coalesce(left_in_horizon, lit(False)).cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    # One low-weight synthetic row per class keeps the fit defined when a class is missing from the history.
    prior = features.sparkSession.range(0, 2, 1, 1).select(
        *(lit(1.0 if name == "workload" else 0.0).alias(name) for name in _FEATURES),
        col("id").cast("double").alias("label"),
        lit(0.01).alias("weight"),
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.002, maxIter=30, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(examples.unionByName(prior))


def score_attrition(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each employee's ``leave_probability``, rounded to six decimals to remove summation-order noise."""
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(features).select(
        "employee_id", probability.alias("leave_probability")
    )


def predict_attrition(
    sources: Sources,
    as_of: date,
    model_path: str,
    training_quarters: int = TRAINING_QUARTERS,
    activity_days: int = ACTIVITY_DAYS,
) -> DataFrame:
    """Train on data recorded before ``as_of``, save the model, and score the employees active on that date.

    The training set covers all employees in the last ``training_quarters``, which should not exceed the available
    attendance history. Work and sick leave features use the ``activity_days`` before each snapshot.
    """
    as_of_sources = sources.recorded_before(as_of)
    training_dates = [
        add_months(as_of, -HORIZON_MONTHS * offset)
        for offset in range(1, training_quarters + 1)
    ]
    features = snapshot_features(as_of_sources, [as_of, *training_dates], activity_days)
    fit_attrition_model(
        features.filter(col("snapshot") < as_of), as_of_sources["employees"]
    ).save(model_path)
    # Reload the model: a newly fitted one holds its training summary and session, which can't be serialized to executors.
    return score_attrition(
        PipelineModel.load(model_path), features.filter(col("snapshot") == as_of)
    )


def attrition_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LAST_QUARTER_START,
    model_path: str | None = None,
    training_quarters: int = TRAINING_QUARTERS,
    activity_days: int = ACTIVITY_DAYS,
) -> DataFrame:
    """Predict each employee's probability of leaving in the quarter after ``as_of`` from historical attrition."""
    sources = read_sources(
        spark, data_dir, ["employees", "attendance", "leave_records"]
    )
    model_path = model_path or new_folder(spark, "attrition_model")
    return predict_attrition(
        sources, as_of, model_path, training_quarters, activity_days
    )


def _as_of_snapshots(df: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    return df.withColumn("snapshot", explode_dates(snapshot_dates)).filter(
        col(RECORDED_AT).cast("date") < col("snapshot")
    )


def _activity(
    sources: Sources, snapshot_dates: Sequence[date], activity_days: int
) -> DataFrame:
    """Aggregate each employee's recent work and sick days as of each snapshot date.

    Snapshots are kept as separate columns during aggregation, so attendance is shuffled only once.
    """
    attendance = sources.optional("attendance").filter(
        (col("hours_worked") > 0) & (col("hours_worked") <= 24)
    )
    sick_leave = sources.optional("leave_records").filter(
        to_category_label("leave_type") == "sick"
    )
    events = drop_null_employee_days(
        attendance.select(*EMPLOYEE_DAY, RECORDED_AT, "hours_worked").unionByName(
            sick_leave.select(*EMPLOYEE_DAY, RECORDED_AT, lit(True).alias("sick")),
            allowMissingColumns=True,
        )
    )
    daily_aggs, employee_aggs = [], []
    for index, snapshot in enumerate(snapshot_dates):
        is_recent = datediff(lit(snapshot), "work_date").between(1, activity_days)
        in_snapshot = is_recent & (col(RECORDED_AT) < start_of_day(snapshot))
        hours_col = f"hours_{index}"
        sick_col = f"sick_{index}"
        daily_aggs.append(
            F.max(when(in_snapshot, col("hours_worked"))).alias(hours_col)
        )
        daily_aggs.append(F.max(when(in_snapshot, col("sick"))).alias(sick_col))
        has_activity = col(hours_col).isNotNull() | col(sick_col).isNotNull()
        employee_aggs.append(
            struct(
                lit(snapshot).alias("snapshot"),
                avg(hours_col).cast("double").alias("day_hours"),
                count(sick_col).alias("sick_days"),
                count_if(has_activity).alias("seen_days"),
                F.max(when(has_activity, col("work_date"))).alias("last_seen"),
            )
        )
    date_range = min(snapshot_dates) - timedelta(days=activity_days), max(
        snapshot_dates
    ) - timedelta(days=1)
    daily = (
        events.filter(col("work_date").between(*date_range))
        .groupBy(*EMPLOYEE_DAY)
        .agg(*daily_aggs)
    )
    return (
        daily.groupBy("employee_id")
        .agg(array(*employee_aggs).alias("seen"))
        .select("employee_id", inline("seen"))
    )

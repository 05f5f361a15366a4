"""Predict regular gross pay from job, department, location, employment type and tenure.

Pay factors are multiplicative, so the model is a ridge regression on log gross pay, which also
limits the influence of outliers such as tenfold data entry errors. Employee identity and pay history
are excluded from the features, so the model can't learn to treat an anomalous salary as normal.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, datediff, exp, floor, lit, log

from starmart.models.features import MISSING, to_category_label, clamp
from starmart.operators.asof import LookupPlan, join_timelines
from starmart.periods import PREVIOUS_RUN_DATE
from starmart.sources.extracts import read_extracts
from starmart.storage.scratch import materialize, new_folder, stage
from starmart.warehouse.records import (
    get_current_values,
    select_job_assignments,
    build_job_timeline,
    get_regular_payments,
)

# Maps each categorical feature to its source column.
_CATEGORIES = {
    "job": "job_id",
    "department": "department_id",
    "site": "location_id",
    "kind": "employment_type",
}
_MAX_TENURE_YEARS = 60
# Number of hashed features, which bounds the model size regardless of category cardinality.
HASH_SLOTS = 1 << 18


def build_pay_features(
    payroll: DataFrame, employees: DataFrame, job_history: DataFrame
) -> DataFrame:
    """Build model features for regular payments that have a pay date and a matching employee record."""
    current_employees = get_current_values(
        employees,
        "employee_id",
        "department_id",
        "location_id",
        "employment_type",
        "hire_date",
    )
    payments = get_regular_payments(payroll).filter(col("pay_date").isNotNull())
    enriched_payments = join_timelines(
        payments.select("payroll_id", "employee_id", "pay_date", "gross_pay"),
        [
            current_employees.withColumn("is_listed", lit(True)),
            build_job_timeline(job_history),
        ],
        "employee_id",
        "pay_date",
        LookupPlan.measure(
            "employee_id",
            [
                employees.select(*current_employees.columns),
                select_job_assignments(job_history),
            ],
            payroll,
        ),
    )
    tenure = clamp(
        floor(datediff("pay_date", "hire_date") / 365.25), 0, _MAX_TENURE_YEARS
    )
    return enriched_payments.filter("is_listed").select(
        "payroll_id",
        "pay_date",
        "gross_pay",
        *(
            to_category_label(column).alias(name)
            for name, column in _CATEGORIES.items()
        ),
        tenure.cast("double").alias("tenure"),
    )


def fit_pay_model(examples: DataFrame, hash_slots: int = HASH_SLOTS) -> PipelineModel:
    """Fit the model on one weighted row per feature combination, which preserves the least-squares solution."""
    weighted_examples = examples.groupBy(*_CATEGORIES, "tenure").agg(
        avg(log("gross_pay")).alias("label"), count("*").cast("double").alias("weight")
    )
    # Two low-weight synthetic rows keep the fit well defined with little or no training data.
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        *(lit(MISSING).alias(name) for name in _CATEGORIES),
        *(col("id").cast("double").alias(name) for name in ("tenure", "label")),
        lit(1e-6).alias("weight"),
    )
    stages = [
        FeatureHasher(
            inputCols=[*_CATEGORIES, "tenure"],
            outputCol="features",
            numFeatures=hash_slots,
        ),
        LinearRegression(weightCol="weight", regParam=1e-5, standardization=False),
    ]
    with stage(weighted_examples.unionByName(prior)) as training:
        return Pipeline(stages=stages).fit(training.rows)


def score_pay(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict ``expected_pay`` for each payment. Categories unseen in training are treated as average."""
    expected_pay = exp(clamp("prediction", -5.0, 25.0))
    return model.transform(examples).select(
        "payroll_id", "gross_pay", expected_pay.alias("expected_pay")
    )


def expected_pay_model(
    spark: SparkSession,
    data_dir: str,
    learn_before: date = PREVIOUS_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Train on payments dated before ``learn_before``, save the model, and score the remaining payments."""
    extracts = read_extracts(
        spark, data_dir, "payroll_transactions", "employees", "job_history"
    )
    examples = materialize(build_pay_features(*extracts))
    model = fit_pay_model(examples.filter(col("pay_date") < learn_before))
    model.save(model_path or new_folder(spark, "pay_model"))
    return score_pay(model, examples.filter(col("pay_date") >= learn_before))

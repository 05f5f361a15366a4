"""Identify work schedules by clustering employees on the weekdays they work."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, count, lit

from starmart.concurrency import run_concurrently
from starmart.functions.dates import BLOCK_DAYS
from starmart.sources.extracts import read_extract
from starmart.storage.scratch import stage
from starmart.warehouse.records import build_day_bitmaps

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def weekday_profiles(attendance: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute ``profile``, the Monday-to-Sunday distribution of ``days_worked``, for employees with at least ``min_days``."""
    days_worked = F.sum(bit_count("day_bits"))
    weekday_masks = (
        sum(1 << day for day in range(weekday, BLOCK_DAYS, 7)) for weekday in range(7)
    )
    shares = (
        F.sum(bit_count(col("day_bits").bitwiseAND(mask))) / days_worked
        for mask in weekday_masks
    )
    return (
        build_day_bitmaps(attendance.filter(col("hours_worked") > 0))
        .groupBy("employee_id")
        .agg(days_worked.alias("days_worked"), array(*shares).alias("profile"))
        .filter(col("days_worked") >= min_days)
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each profile the ``cluster_id`` of its nearest centroid, so identical profiles share a cluster."""
    staged = stage(profiles, employees=count("*"))
    points = staged.rows.withColumn("features", array_to_vector(col("profile")))
    if staged.metrics["employees"]:
        estimators = [
            KMeans(k=num_clusters, seed=seed, tol=1e-3, predictionCol="cluster_id")
            for seed in _SEEDS
        ]
        models = run_concurrently(
            profiles.sparkSession, lambda estimator: estimator.fit(points), estimators
        )
        points = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )
    else:
        points = points.withColumn("cluster_id", lit(0))
    return points.select("employee_id", "days_worked", "cluster_id")


def work_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into at most four work patterns by the weekdays they work."""
    return cluster_profiles(
        weekday_profiles(read_extract(spark, data_dir, "attendance"))
    )

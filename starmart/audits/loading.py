"""Load audits: dry-run row counts, star schema integrity checks and feed volume monitoring."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from starmart.functions.columns import quoted
from starmart.functions.numbers import sum_or_zero
from starmart.operators.dedup import RECORDED_AT
from starmart.operators.sifting import prefilter_by_keys
from starmart.operators.sizing import spread, estimate_task_count
from starmart.periods import RUN_DATE
from starmart.plans.batch_load import build_dimensions, build_facts, run_load
from starmart.plans.load_runs import extracts_config
from starmart.sources.extracts import read_sources
from starmart.sources.source_set import (
    Sources,
    row_counts,
    union_tables,
    union_with_labels,
)
from starmart.storage.scratch import materialize
from starmart.storage.table import Table

# Maps each foreign key of the work fact to the dimension table and column it references.
WORK_FACT_LINKS = {
    "employee_hk": ("dim_employee", "employee_hk"),
    "job_hk": ("dim_job", "job_hk"),
    "work_date": ("dim_date", "date_value"),
}
DAILY_FEEDS = ("attendance", "leave_records")


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the batch load and return row counts for every source, dimension and fact without storing them."""
    sources = read_sources(spark, data_dir)
    layers = {
        "source": sources,
        "dimension": build_dimensions(sources),
        "fact": build_facts(sources),
    }
    return union_with_labels(
        "layer", {name: row_counts(tables) for name, tables in layers.items() if tables}
    )


def _candidate_duplicates(table: Table) -> DataFrame:
    """Return a superset of the rows with duplicate keys. For large tables, only 64-bit key hashes are shuffled."""
    df = table.read()
    if not (num_tasks := estimate_task_count(df)):
        return df
    df = df.withColumn("_code", xxhash64(*map(quoted, table.keys)))
    duplicate_hashes = (
        spread(df.select("_code"), num_tasks, "_code")
        .groupBy("_code")
        .count()
        .filter(col("count") > 1)
    )
    return prefilter_by_keys(df, materialize(duplicate_hashes), ["_code"])[0]


def check_integrity(tables: Mapping[str, Table]) -> DataFrame:
    """Count the rows that fail each uniqueness and referential integrity check, per stored table.

    'repeated key' and 'dangling <column>' should be 0. 'null <column>' counts the fact rows that an
    inner join to that dimension would drop.
    """

    def count_failures(
        table_name: str, key_counts: DataFrame, checks: Mapping[str, Column]
    ) -> DataFrame:
        totals = key_counts.agg(
            *(
                sum_or_zero(failure_count).alias(check)
                for check, failure_count in checks.items()
            )
        )
        per_check = totals.unpivot([], list(checks), "check_name", "failing_rows")
        return per_check.select(lit(table_name).alias("target_table"), "*")

    row_count = col("count")
    results = [
        count_failures(
            name,
            _candidate_duplicates(table).groupBy(*table.keys).count(),
            {"repeated key": row_count - 1},
        )
        for name, table in tables.items()
        if table.keys
    ]
    for column, (dimension, key) in WORK_FACT_LINKS.items():
        dimension_keys = (
            tables[dimension].read().select(col(key).alias("member")).distinct()
        )
        foreign_key_counts = tables["fact_employee_work"].read().groupBy(column).count()
        checks = {
            f"null {column}": when(col(column).isNull(), row_count),
            f"dangling {column}": when(
                col(column).isNotNull() & col("member").isNull(), row_count
            ),
        }
        joined = foreign_key_counts.join(
            dimension_keys, col(column) == col("member"), "left"
        )
        results.append(count_failures("fact_employee_work", joined, checks))
    return union_tables(results)


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then check the unique and foreign key constraints that Parquet can't enforce."""
    return check_integrity(run_load(spark, extracts_config(spark, data_dir)).tables)


def find_feed_volume_anomalies(
    feeds: Sources, run_date: date, factor: int = 2, min_rows: int = 10
) -> DataFrame:
    """Return the days on which a feed's row count is more than ``factor`` times above or below its baseline.

    The baseline, ``usual_rows``, is the median for the same weekday over the previous four weeks. A day
    is reported only if its count or its baseline is at least ``min_rows``. Days without data count as
    zero rows. A feed that has stopped is zero-filled up to but excluding ``run_date``, which is incomplete.
    """
    entries = union_tables(
        df.select(
            lit(name).alias("source_table"), col(RECORDED_AT).cast("date").alias("day")
        )
        for name, df in feeds.items()
    )
    feed_window = Window.partitionBy("source_table")
    next_day = coalesce(lead("day").over(feed_window.orderBy("day")), lit(run_date))
    daily_counts = (
        entries.groupBy("source_table", "day")
        .count()
        .withColumn("silent_days", greatest(datediff(next_day, "day") - 1, lit(0)))
        .withColumn("offset", explode(sequence(lit(0), "silent_days")))
        .select(
            "source_table",
            date_add("day", col("offset")).alias("entry_date"),
            when(col("offset") == 0, col("count")).otherwise(0).alias("row_count"),
        )
    )
    lagged_counts = [
        lag("row_count", days).over(feed_window.orderBy("entry_date"))
        for days in (7, 14, 21, 28)
    ]
    median = (sum(lagged_counts) - greatest(*lagged_counts) - least(*lagged_counts)) / 2
    larger, smaller = (fn("row_count", "usual_rows") for fn in (greatest, least))
    return daily_counts.withColumn("usual_rows", median).filter(
        (larger >= min_rows) & (larger > smaller * factor)
    )


def feed_volume_alerts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report days with anomalous attendance or leave volume, which suggests an outage or a resend."""
    return find_feed_volume_anomalies(
        read_sources(spark, data_dir, DAILY_FEEDS), run_date
    )

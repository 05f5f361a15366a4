"""Registry of erased employees, applied as a filter by every load and warehouse stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from starmart.functions.columns import quoted
from starmart.operators.dedup import deduplicate_latest
from starmart.operators.joins import fits_broadcast, join_small_right
from starmart.operators.sifting import prefilter_by_keys, should_skip_prefilter
from starmart.sources.source_set import Sources
from starmart.storage.spec import TableSpec
from starmart.storage.table import Database

ERASED_EMPLOYEES = TableSpec(
    "erased_employees", "employee_hk STRING, employee_id BIGINT", ("employee_hk",)
)


def exclude_erased_employees(database: Database, df: DataFrame) -> DataFrame:
    """Return the rows whose ``employee_id`` is not in the database's erasure registry."""
    if not database.has_table(ERASED_EMPLOYEES.name):
        return df
    erased_ids = database.table(ERASED_EMPLOYEES).read().select("employee_id")
    if fits_broadcast(erased_ids) or should_skip_prefilter(erased_ids):
        return df.join(broadcast(erased_ids), "employee_id", "left_anti").select(
            *map(quoted, df.columns)
        )
    candidates, unmatched = prefilter_by_keys(df, erased_ids, ["employee_id"])
    return _filter_erased_rows(candidates, erased_ids).unionByName(unmatched)


def _filter_erased_rows(df: DataFrame, erased_ids: DataFrame) -> DataFrame:
    not_erased = col("_erased").isNull()
    retained = join_small_right(
        df, erased_ids.withColumn("_erased", lit(True)), "employee_id"
    ).filter(not_erased)
    # Derive the id column to hide the join's output partitioning from the planner. Spark 4.1 can assume that a
    # union of two such DataFrames preserves the partitioning, and then lose it at runtime.
    return retained.withColumn(
        "employee_id", when(not_erased, col("employee_id"))
    ).select(*map(quoted, df.columns))


def exclude_erased_from_sources(database: Database, sources: Sources) -> Sources:
    """Remove erased employees from all sources. A payment is attributed to the employee on its latest version."""
    if not database.has_table(ERASED_EMPLOYEES.name):
        return sources
    employee_sources = {
        name: df for name, df in sources.items() if "employee_id" in df.columns
    }
    if "payroll_transactions" in employee_sources:
        employee_sources["payroll_transactions"] = deduplicate_latest(
            employee_sources["payroll_transactions"], "payroll_id"
        )
    return Sources(
        sources.spark,
        sources
        | {
            name: exclude_erased_employees(database, df)
            for name, df in employee_sources.items()
        },
    )

"""The assignment dimension, partitioned by department, so a transfer moves a row to another partition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starmart.config import CONF_FOLDER
from starmart.functions.keys import hash_key
from starmart.operators.changes import CHANGE_KIND
from starmart.periods import PREVIOUS_RUN_DATE
from starmart.plans.batch_load import create_targets, load_sources
from starmart.plans.load_runs import extracts_config
from starmart.sources.source_set import recorded_before, recorded_since
from starmart.storage.loads import sync_table, upsert
from starmart.storage.scratch import materialize
from starmart.storage.table import Table
from starmart.warehouse.records import get_current_values

ASSIGNMENTS_CONFIG = str(CONF_FOLDER / "assignments.toml")


def assignments(employees: DataFrame) -> DataFrame:
    """Return each employee's current location, manager and department."""
    current = get_current_values(
        employees, "employee_id", "location_id", "manager_id", "department_id"
    )
    return current.withColumn("employee_hk", hash_key("employee_id"))


def merge_assignments(table: Table, batch: DataFrame) -> DataFrame:
    """Upsert one row per employee, and return the changed keys as 'inserted', 'moved' (new department) or 'updated'."""
    existing = materialize(table.read().join(batch, "employee_hk", "left_semi"))
    changes = sync_table(table, batch, deletes=False, replacing=existing).rows
    old_departments = existing.select(
        "employee_hk", col("department_id").alias("old_department")
    )
    has_moved = (col(CHANGE_KIND) == "updated") & ~col("department_id").eqNullSafe(
        col("old_department")
    )
    change_kind = when(has_moved, "moved").otherwise(col(CHANGE_KIND))
    return changes.join(old_departments, "employee_hk", "left").select(
        "employee_hk", change_kind.alias(CHANGE_KIND)
    )


def partitioned_dimension_upsert(
    spark: SparkSession, data_dir: str, previous_run: date = PREVIOUS_RUN_DATE
) -> DataFrame:
    """Load assignments as of ``previous_run``, upsert later records, and return each row with its ``change_kind``."""
    config = extracts_config(spark, data_dir, ASSIGNMENTS_CONFIG, sources=["employees"])
    table = create_targets(spark, config)["dim_assignment"]
    employees = load_sources(spark, config, ["employees"]).required("employees")
    upsert(table, assignments(recorded_before(employees, previous_run)), unique=True)
    changes = merge_assignments(
        table, assignments(recorded_since(employees, previous_run))
    )
    return (
        table.read()
        .join(changes, "employee_hk", "left")
        .fillna({CHANGE_KIND: "unchanged"})
    )

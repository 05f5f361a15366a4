"""Purge terminated employees from the warehouse once their retention period has expired."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from starmart.concurrency import run_concurrently
from starmart.config import LoadConfig
from starmart.functions.keys import hash_key
from starmart.operators.joins import join_small_right
from starmart.plans.batch_load import create_targets, load_sources, target_database
from starmart.session import session_settings
from starmart.storage.loads import append_new, delete_matching
from starmart.storage.scratch import stage
from starmart.streaming.warehouse import EMPLOYEE_DETAILS, PAYMENT_VERSIONS
from starmart.warehouse.erasure import ERASED_EMPLOYEES
from starmart.warehouse.records import get_current_values

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PurgeResult:
    """Deleted row counts per table, and superseded folders from other processes that may still hold purged rows."""

    deleted: Mapping[str, int]
    folders_left: tuple[str, ...]


def purge_leavers(
    spark: SparkSession, config: LoadConfig, cutoff_date: date
) -> PurgeResult:
    """Delete the employee, work and payroll rows of anyone whose current termination date precedes ``cutoff_date``.

    Employees are first added to the erasure register, so later loads exclude them and an interrupted purge can be
    rerun. Source filters are ignored. Superseded folders are deleted if this process created them; the rest are
    returned, and the erasure is incomplete until a retention job removes them.
    """
    with session_settings(spark, config.spark_settings):
        database = target_database(spark, config)
        stream_state_specs = (
            spec
            for spec in (EMPLOYEE_DETAILS, PAYMENT_VERSIONS)
            if database.has_table(spec.name)
        )
        tables = create_targets(spark, config) | {
            spec.name: database.table(spec) for spec in stream_state_specs
        }
        sources = load_sources(spark, replace(config, source_filters={}))

        employees_df = get_current_values(
            sources.required("employees", "termination_date"),
            "employee_id",
            "termination_date",
        )
        expired_df = employees_df.filter(col("termination_date") < cutoff_date)
        erasure_register = database.table(ERASED_EMPLOYEES)
        append_new(
            erasure_register,
            expired_df.withColumn("employee_hk", hash_key("employee_id")),
            unique=True,
        )
        ids_df = erasure_register.read().select("employee_id")
        hash_keys_df = erasure_register.read().select("employee_hk")
        payments_df = get_current_values(
            sources.optional("payroll_transactions"), "payroll_id", "employee_id"
        )

        with stage(
            join_small_right(payments_df, ids_df, "employee_id", "inner").select(
                "payroll_id"
            )
        ) as staged_payments:
            delete_keys = {
                "dim_employee": hash_keys_df,
                "fact_employee_work": hash_keys_df,
                "fact_payroll": staged_payments.rows,
                EMPLOYEE_DETAILS.name: ids_df,
                PAYMENT_VERSIONS.name: staged_payments.rows,
            }
            table_names = [name for name in delete_keys if name in tables]
            deleted_counts = dict(
                run_concurrently(
                    spark,
                    lambda name: (
                        name,
                        delete_matching(tables[name], delete_keys[name]),
                    ),
                    table_names,
                )
            )
    remaining_folders = tuple(
        folder for name in table_names for folder in tables[name].expire()
    )
    log.info("purged rows: %s", deleted_counts)
    if remaining_folders:
        log.warning(
            "%d folders of earlier runs may still hold erased rows",
            len(remaining_folders),
        )
    return PurgeResult(deleted_counts, remaining_folders)

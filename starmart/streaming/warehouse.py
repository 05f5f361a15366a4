"""Streaming updates to the warehouse's employee dimension and its work and payroll facts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, struct

from starmart.concurrency import run_concurrently
from starmart.config import standard_targets
from starmart.operators.asof import LookupPlan
from starmart.operators.dedup import RECORDED_AT, deduplicate_latest, deduplicate_by_max
from starmart.operators.joins import null_safe_semi_join
from starmart.operators.sizing import estimate_task_count
from starmart.sources.extracts import read_extract, read_sources
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.sources.source_set import (
    SourceError,
    Sources,
    union_tables,
    with_missing_columns,
)
from starmart.storage.loads import upsert_with_reducer, located, upsert
from starmart.storage.scratch import materialize
from starmart.storage.spec import Partitioning, TableSpec
from starmart.storage.table import Database, Table
from starmart.streaming.job import Landing, StreamingJob, replay
from starmart.warehouse.dimensions import (
    DETAIL_SOURCES,
    EMPLOYEE_SOURCES,
    employee_members,
)
from starmart.warehouse.erasure import (
    exclude_erased_from_sources,
    exclude_erased_employees,
)
from starmart.warehouse.facts import (
    WORK_SOURCES,
    Staffing,
    union_attendance_and_leave,
    prepare_work_days_for_write,
    with_payroll_keys,
)
from starmart.warehouse.records import EMPLOYEE_DAY, round_to_cents

PAYMENT_VERSIONS = TableSpec(
    "payment_versions",
    SOURCE_SCHEMAS["payroll_transactions"],
    ("payroll_id",),
    Partitioning.by_id_block("payroll_id"),
)
EMPLOYEE_DETAILS = TableSpec(
    "employee_details",
    "employee_id BIGINT, is_listed BOOLEAN, "
    + ", ".join(
        f"{feed} STRUCT<{RECORDED_AT} TIMESTAMP_NTZ, {', '.join(f'{column} STRING' for column in columns)}>"
        for feed, columns in DETAIL_SOURCES.items()
    ),
    ("employee_id",),
    Partitioning.by_id_block("employee_id"),
)
_DAILY_PARTITIONING = Partitioning("work_date", data_type="date")


class WorkFactStream(StreamingJob):
    """Updates the work fact from streamed attendance, using a snapshot of staff and jobs taken at construction.

    As in the batch load, the maximum row per key is kept, so arrival order doesn't matter. New keys
    are appended, and a day's partition is rewritten only if one of its stored rows is superseded.
    """

    def __init__(
        self, database: Database, sources: Sources, spec: TableSpec | None = None
    ) -> None:
        self.fact = database.table(spec or standard_targets()["fact_employee_work"])
        self._database = database
        self._leave = sources.optional("leave_records", *EMPLOYEE_DAY, "leave_hours")
        staffing = Staffing.of(sources)
        listed, jobs_held = run_concurrently(
            database.spark, materialize, [staffing.listed, staffing.jobs_held]
        )
        self._staffing = replace(staffing, listed=listed, jobs_held=jobs_held)
        self._plan = LookupPlan.measure("employee_id", staffing.histories)

    def read(self, landing: Landing) -> DataFrame:
        return landing.stream("attendance").select(*EMPLOYEE_DAY, "hours_worked")

    def apply(self, batch: DataFrame) -> None:
        days = batch.agg(collect_set(_DAILY_PARTITIONING.label)).first()[0]
        entries = union_attendance_and_leave(
            exclude_erased_employees(self._database, batch),
            self._leave.filter(_DAILY_PARTITIONING.among(days)),
        )
        plan = replace(self._plan, tasks=estimate_task_count(entries))
        work_days = prepare_work_days_for_write(entries, self._staffing, plan)
        is_deduplicated = set(standard_targets()["fact_employee_work"].keys) <= set(
            self.fact.keys
        )
        upsert_with_reducer(
            self.fact,
            work_days,
            lambda df: deduplicate_by_max(df, self.fact.keys),
            reduced=is_deduplicated,
        )


class EmployeeDimensionStream(StreamingJob):
    """Updates the employee dimension from three change feeds that may arrive in any order.

    The dimension has no change timestamps, so ``employee_details`` tracks whether each id is in ``employees``,
    and its latest row from each detail feed. Batch loads don't write that table: pass their ``sources``
    whenever one has run since the stream last did, so that the table is synced with them first.
    """

    def __init__(
        self,
        database: Database,
        sources: Sources | None = None,
        spec: TableSpec | None = None,
    ) -> None:
        self.details = database.table(EMPLOYEE_DETAILS)
        self.dimension = database.table(spec or standard_targets()["dim_employee"])
        self._database = database
        if _needs_bootstrap(self.dimension, self.details, sources, "employees"):
            snapshot = self._changes(
                _conform_to_feed_schemas(database, sources).optional
            )
            upsert_with_reducer(self.details, self._latest(snapshot), self._latest)

    def read(self, landing: Landing) -> DataFrame:
        return self._changes(landing.stream)

    def apply(self, batch: DataFrame) -> None:
        detail_columns = (
            f"{feed}.{column}"
            for feed, columns in DETAIL_SOURCES.items()
            for column in columns
        )
        with _update_state(
            self.details, exclude_erased_employees(self._database, batch), self._latest
        ) as affected_rows:
            listed_employees = affected_rows.filter("is_listed").select(
                "employee_id", *detail_columns
            )
            upsert(self.dimension, employee_members(listed_employees), unique=True)

    @staticmethod
    def _changes(read_feed: Callable[[str], DataFrame]) -> DataFrame:
        listed_employees = read_feed("employees").select(
            "employee_id", lit(True).alias("is_listed")
        )
        detail_updates = (
            read_feed(feed).select(
                "employee_id", struct(RECORDED_AT, *columns).alias(feed)
            )
            for feed, columns in DETAIL_SOURCES.items()
        )
        return union_tables([listed_employees, *detail_updates])

    @staticmethod
    def _latest(changes: DataFrame) -> DataFrame:
        return changes.groupBy("employee_id").agg(
            *(F.max(name).alias(name) for name in ("is_listed", *DETAIL_SOURCES))
        )


class PayrollFactStream(StreamingJob):
    """Updates the payroll fact from streamed payment versions.

    The fact doesn't record which version a row came from, so ``payment_versions`` keeps each payment's
    latest source row. A late-arriving older version is discarded there and never reaches the fact. Batch
    loads don't write that table: pass their ``sources`` whenever one has run since the stream last did.
    """

    def __init__(
        self,
        database: Database,
        sources: Sources | None = None,
        spec: TableSpec | None = None,
    ) -> None:
        self.versions = database.table(PAYMENT_VERSIONS)
        self.fact = database.table(spec or standard_targets()["fact_payroll"])
        self._database = database
        if _needs_bootstrap(self.fact, self.versions, sources, "payroll_transactions"):
            snapshot = _conform_to_feed_schemas(database, sources)[
                "payroll_transactions"
            ]
            upsert_with_reducer(self.versions, self._latest(snapshot), self._latest)

    def read(self, landing: Landing) -> DataFrame:
        return landing.stream("payroll_transactions")

    def apply(self, batch: DataFrame) -> None:
        with _update_state(
            self.versions, exclude_erased_employees(self._database, batch), self._latest
        ) as affected_rows:
            upsert(
                self.fact, with_payroll_keys(round_to_cents(affected_rows)), unique=True
            )

    @staticmethod
    def _latest(payroll: DataFrame) -> DataFrame:
        return deduplicate_latest(payroll, "payroll_id")


@contextmanager
def _update_state(
    state: Table, batch: DataFrame, latest: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Upsert a batch into the state table, and yield the state rows for all the batch's keys, changed or not."""
    with located(state, latest(batch)) as (deduplicated, partitions):
        upsert_with_reducer(state, deduplicated, latest, partitions=partitions)
        yield null_safe_semi_join(state.read(partitions), deduplicated, state.keys)


def _conform_to_feed_schemas(database: Database, sources: Sources) -> Sources:
    """Add missing feed columns to the sources. A row without ``recorded_at`` ranks older than any streamed row."""
    names = sources.keys() & SOURCE_SCHEMAS
    feeds = {
        name: with_missing_columns(sources[name], SOURCE_SCHEMAS[name])
        for name in names
    }
    return exclude_erased_from_sources(database, Sources(sources.spark, feeds))


def _needs_bootstrap(
    target: Table, state: Table, sources: Sources | None, main_source: str
) -> bool:
    """Return whether to bootstrap a stream's state from the sources.

    Raises ``SourceError`` if a non-empty target has neither state nor its main source, as streaming would corrupt it.
    """
    if target.is_empty():
        return False
    has_source = main_source in (sources or ())
    if not has_source and state.is_empty():
        raise SourceError(
            f"{target.name} is already filled, so its stream needs the source {main_source} to start"
        )
    return has_source


def stream_work_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay attendance as a stream into the work fact, and return the stored table."""
    sources = read_sources(spark, data_dir, WORK_SOURCES)
    job = WorkFactStream(Database.scratch(spark), sources)
    replay(spark, job, {"attendance": sources.required("attendance")})
    return job.fact.read()


def stream_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the three employee feeds as streams into the dimension, and return the stored table."""
    job = EmployeeDimensionStream(Database.scratch(spark))
    replay(spark, job, read_sources(spark, data_dir, EMPLOYEE_SOURCES))
    return job.dimension.read()


def stream_payroll_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay payments as a stream, applying corrections and ignoring redeliveries; return the stored fact."""
    job = PayrollFactStream(Database.scratch(spark))
    replay(
        spark,
        job,
        {"payroll_transactions": read_extract(spark, data_dir, "payroll_transactions")},
    )
    return job.fact.read()

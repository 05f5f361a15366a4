"""Streaming attendance monitors: hourly entries per site, work on leave days, and long work streaks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    substring,
    unhex,
)

from starmart.functions.dates import hour_start, month_start
from starmart.functions.keys import composite_key
from starmart.functions.numbers import RAW_HOURS_TOTAL, hours, sum_or_zero
from starmart.operators.changes import changed_rows
from starmart.operators.intervals import merge_intervals
from starmart.operators.joins import null_safe_semi_join, null_safe_anti_join
from starmart.sources.extracts import read_sources
from starmart.sources.source_set import union_tables
from starmart.storage.loads import affected_partitions, sync_table, upsert
from starmart.storage.scratch import Staged, stage
from starmart.storage.spec import Partitioning, TableSpec
from starmart.storage.table import Database, Table
from starmart.streaming.job import Landing, StreamingJob, replay
from starmart.warehouse.records import EMPLOYEE_DAY, drop_null_employee_days

_DAY_HOURS = "employee_id BIGINT, work_date DATE, hours_worked DECIMAL(10,2), leave_hours DECIMAL(10,2)"
_SITE_HOUR = ("location_id", "hour_start")

READINGS_SEEN = TableSpec(
    "reading_digests",
    "digest BINARY, location_id BIGINT, hour_start TIMESTAMP_NTZ, is_backdated BOOLEAN, hours_worked DECIMAL(9,3)",
    ("digest",),
    Partitioning.by_day("hour_start"),
)
SITE_HOURLY_ENTRIES = TableSpec(
    "site_hourly_entries",
    "location_id BIGINT, hour_start TIMESTAMP_NTZ, entry_count BIGINT, backdated_count BIGINT, "
    "hours_total DECIMAL(19,3)",
    _SITE_HOUR,
    Partitioning.by_day("hour_start"),
)
DAYS_SEEN = TableSpec(
    "work_and_leave_days", _DAY_HOURS, EMPLOYEE_DAY, Partitioning.by_column("work_date")
)
LEAVE_MATCHES = TableSpec(
    "leave_attendance_matches",
    _DAY_HOURS,
    EMPLOYEE_DAY,
    Partitioning.by_column("work_date"),
)
WORK_CALENDAR = TableSpec(
    "work_calendar",
    "employee_id BIGINT, month_start DATE, day_bits INT",
    ("employee_id", "month_start"),
    Partitioning.by_month("month_start"),
)
WORK_STREAKS = TableSpec(
    "work_streaks",
    "employee_id BIGINT, first_day DATE, last_day DATE, day_count INT",
    ("employee_id", "last_day"),
    Partitioning.by_month("last_day"),
)


class SiteTrafficStream(StreamingJob):
    """Aggregates readings by site and hour of entry, deduplicating redelivered rows.

    Each reading is stored as a digest plus the columns to aggregate. A duplicate has the same ``recorded_at``
    as the original, so only that day's partition is checked. Only site-hours with new rows are
    recomputed, and the readings are stored last, which makes reprocessing a batch idempotent.
    """

    def __init__(self, database: Database) -> None:
        self.seen = database.table(READINGS_SEEN)
        self.figures = database.table(SITE_HOURLY_ENTRIES)

    def read(self, landing: Landing) -> DataFrame:
        readings = landing.stream("attendance")
        return readings.select(
            substring(unhex(composite_key(*readings.columns)), 1, 16).alias("digest"),
            "location_id",
            hour_start("recorded_at").alias("hour_start"),
            (col("work_date") < col("recorded_at").cast("date")).alias("is_backdated"),
            "hours_worked",
        )

    def apply(self, batch: DataFrame) -> None:
        deduplicated = batch.distinct()
        redelivered = null_safe_semi_join(
            self.seen.read(affected_partitions(self.seen, batch)),
            deduplicated,
            self.seen.keys,
        )
        with _stage_for_table(
            self.seen, null_safe_anti_join(deduplicated, redelivered, self.seen.keys)
        ) as new:
            if not (days := new.metrics["partitions"]):
                return
            existing = null_safe_semi_join(
                self.seen.read(days),
                new.rows.select(*_SITE_HOUR).distinct(),
                _SITE_HOUR,
            )
            hourly_totals = (
                union_tables([existing, new.rows])
                .groupBy(*_SITE_HOUR)
                .agg(
                    count("*").alias("entry_count"),
                    count_if("is_backdated").alias("backdated_count"),
                    sum_or_zero("hours_worked", RAW_HOURS_TOTAL).alias("hours_total"),
                )
            )
            upsert(self.figures, hourly_totals, unique=True)
            self.seen.append(new.rows)


class LeaveMatchStream(StreamingJob):
    """Finds days on which an employee both worked and took leave, regardless of which record arrives first.

    A log tracks the maximum work and leave hours per employee and day, and grows only when a maximum increases.
    Unlike a stream-stream join, this avoids pairing individual attendance and leave records, and keeps no
    unmatched rows in the state store.
    """

    _MEASURES = {"attendance": "hours_worked", "leave_records": "leave_hours"}

    def __init__(self, database: Database) -> None:
        self.days = database.table(DAYS_SEEN)
        self.matches = database.table(LEAVE_MATCHES)

    def read(self, landing: Landing) -> DataFrame:
        return union_tables(
            drop_null_employee_days(landing.stream(feed))
            .select(*EMPLOYEE_DAY, hours(name).alias(name))
            .filter(col(name) > 0)
            for feed, name in self._MEASURES.items()
        )

    def apply(self, batch: DataFrame) -> None:
        with _stage_changed_totals(
            self.days,
            batch,
            *(F.max(name).alias(name) for name in self._MEASURES.values()),
        ) as changes:
            if changes.metrics["partitions"]:
                upsert(self.matches, changes.rows.dropna(), unique=True)
                self.days.append(changes.rows)


class WorkStreakStream(StreamingJob):
    """Tracks streaks of at least ``min_days`` consecutive days worked. Late data may extend or merge them.

    Worked days are logged as a bitmask per employee and month. A new day can only connect to stored
    streaks and to shorter runs, which end within ``min_days`` of it. So a batch reads only the employees
    with a new day: the surrounding months, and their streaks that end in those months or later.
    """

    def __init__(self, database: Database, min_days: int = 6) -> None:
        if not 1 <= min_days <= 28:
            raise ValueError("min_days must be between 1 and 28")
        self.calendar = database.table(WORK_CALENDAR)
        self.streaks = database.table(WORK_STREAKS)
        self._min_days = min_days

    def read(self, landing: Landing) -> DataFrame:
        return (
            drop_null_employee_days(landing.stream("attendance"))
            .filter(col("hours_worked") > 0)
            .select(*EMPLOYEE_DAY)
        )

    def apply(self, batch: DataFrame) -> None:
        day_masks = batch.select(
            "employee_id",
            month_start("work_date").alias("month_start"),
            expr("shiftleft(1, dayofmonth(work_date) - 1)").alias("day_bits"),
        )
        with _stage_changed_totals(
            self.calendar, day_masks, bit_or("day_bits").alias("day_bits")
        ) as changes:
            if months := changes.metrics["partitions"]:
                self._extend(
                    changes.rows,
                    {
                        adjacent
                        for month in months
                        for adjacent in _adjacent_month_range(int(month))
                    },
                )
                self.calendar.append(changes.rows)

    def _extend(self, changed_masks: DataFrame, months: set[int]) -> None:
        employees = changed_masks.select("employee_id").distinct()
        stored_masks = null_safe_semi_join(
            self.calendar.read(list(map(str, months))), employees, ["employee_id"]
        )
        merged_masks = (
            union_tables([stored_masks, changed_masks])
            .groupBy(*self.calendar.keys)
            .agg(bit_or("day_bits").alias("day_bits"))
        )
        streak_partitions = [
            month for month in self.streaks.partitions() if int(month) >= min(months)
        ]
        stored_streaks = null_safe_semi_join(
            self.streaks.read(streak_partitions), employees, ["employee_id"]
        )
        streaks = merge_intervals(
            union_tables([_streaks_within_months(merged_masks), stored_streaks]),
            "employee_id",
            "first_day",
            "last_day",
        )
        streaks = streaks.withColumn("day_count", datediff("last_day", "first_day") + 1)
        sync_table(
            self.streaks,
            streaks.filter(col("day_count") >= self._min_days),
            replacing=stored_streaks,
        ).discard()


def _stage_for_table(table: Table, df: DataFrame) -> Staged:
    return stage(table.conform(df), partitions=collect_set(table.partitioning.label))


def _stage_changed_totals(
    log: Table, batch: DataFrame, *aggregations: Column
) -> Staged:
    """Stage ``aggregations`` over the log and the batch combined, for keys whose values the batch changes.

    Append the result to the log only after processing it, so that a retried batch detects the same changes.
    """

    def union_and_aggregate(*dfs: DataFrame) -> DataFrame:
        return union_tables(dfs).groupBy(*log.keys).agg(*aggregations)

    stored_totals = union_and_aggregate(
        null_safe_semi_join(
            log.read(affected_partitions(log, batch)),
            union_and_aggregate(batch),
            log.keys,
        )
    )
    return _stage_for_table(
        log,
        changed_rows(
            stored_totals,
            union_and_aggregate(stored_totals, batch),
            log.keys,
            deletes=False,
        ),
    )


def _adjacent_month_range(year_month: int) -> list[int]:
    year, month = divmod(year_month, 100)
    return [
        index // 12 * 100 + index % 12 + 1
        for index in range(year * 12 + month - 2, year * 12 + month + 1)
    ]


def _streaks_within_months(calendar: DataFrame) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of each run of set bits in ``day_bits``."""
    offset = col("offset")
    is_run_start = getbit(expr("day_bits & ~shiftleft(day_bits, 1)"), offset) == 1
    remaining_bits = expr("shiftright(CAST(day_bits AS BIGINT), offset)")
    run_length = bit_count(remaining_bits.bitwiseAND(bitwise_not(remaining_bits + 1)))
    return (
        calendar.withColumn("offset", explode(sequence(lit(0), lit(30))))
        .filter(is_run_start)
        .select(
            "employee_id",
            date_add("month_start", offset).alias("first_day"),
            date_add("month_start", offset + run_length - 1).alias("last_day"),
        )
    )


def stream_site_hourly_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay attendance as a stream, and return the published traffic per site and hour."""
    job = SiteTrafficStream(Database.scratch(spark))
    replay(spark, job, read_sources(spark, data_dir, ["attendance"]))
    return job.figures.read()


def stream_leave_attendance_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay attendance and leave as two streams, and return the days that appear in both."""
    job = LeaveMatchStream(Database.scratch(spark))
    replay(spark, job, read_sources(spark, data_dir, ["attendance", "leave_records"]))
    return job.matches.read()


def stream_work_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay attendance as a stream, and return the streaks of six or more days without a day off."""
    job = WorkStreakStream(Database.scratch(spark))
    replay(spark, job, read_sources(spark, data_dir, ["attendance"]))
    return job.streaks.read()

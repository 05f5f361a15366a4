"""Streams under the worst delivery: rows out of order and sent twice, and a crash inside a batch."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from starmart.sources.extracts import read_sources
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.sources.source_set import SourceError, Sources
from starmart.storage.scratch import unique_name
from starmart.storage.table import Database
from starmart.streaming.attendance import (
    LeaveMatchStream,
    SiteTrafficStream,
    WorkStreakStream,
)
from starmart.streaming.attendance_sql import (
    LEAVE_ATTENDANCE_MATCH_SQL,
    SITE_HOURLY_ENTRIES_SQL,
    WORK_STREAKS_SQL,
)
from starmart.streaming.job import Landing
from starmart.streaming.timesheets import FEED, TimesheetStream
from starmart.streaming.warehouse import (
    EmployeeDimensionStream,
    PayrollFactStream,
    WorkFactStream,
)
from starmart.warehouse.dimensions import EMPLOYEE_SOURCES
from starmart.warehouse.table_loads import load_target
from starmart.warehouse.table_loads_sql import (
    DIM_EMPLOYEE_SQL,
    FACT_EMPLOYEE_WORK_SQL,
    FACT_PAYROLL_SQL,
)
from tests.comparison import assert_matches_sql, assert_rows, data_files, local_path

# Each job with its feeds, the table that it publishes, and what that must hold in the end.
STREAMS = {
    WorkFactStream: (["attendance"], "fact", FACT_EMPLOYEE_WORK_SQL),
    EmployeeDimensionStream: (EMPLOYEE_SOURCES, "dimension", DIM_EMPLOYEE_SQL),
    PayrollFactStream: (["payroll_transactions"], "fact", FACT_PAYROLL_SQL),
    SiteTrafficStream: (["attendance"], "figures", SITE_HOURLY_ENTRIES_SQL),
    LeaveMatchStream: (
        ["attendance", "leave_records"],
        "matches",
        LEAVE_ATTENDANCE_MATCH_SQL,
    ),
    WorkStreakStream: (["attendance"], "streaks", WORK_STREAKS_SQL),
}
# The tables that each job writes, in order, for the second delivery of the awkward extracts.
OUTPUT_TABLES = {
    WorkFactStream: ["fact"],
    EmployeeDimensionStream: ["details", "dimension"],
    PayrollFactStream: ["versions", "fact"],
    SiteTrafficStream: ["figures", "seen"],
    LeaveMatchStream: ["matches", "days"],
    WorkStreakStream: ["calendar"],
}


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def crash(*_):
    raise OSError("power cut")


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_order_repeats_and_crashes_change_nothing(
    spark, database, awkward_dir, landing, checkpoint, stream
):
    feeds, result, sql = STREAMS[stream]
    sources = read_sources(spark, awkward_dir)

    def restarted():
        return (
            stream(database, sources) if stream is WorkFactStream else stream(database)
        )

    def deliver(*thirds):
        for feed in feeds:
            landing.deliver(
                feed, sources[feed].filter(pmod(F.hash("*"), lit(3)).isin(*thirds))
            )

    deliver(0, 1)
    restarted().catch_up(landing, checkpoint)
    assert not getattr(restarted(), result).read().isEmpty()

    deliver(1, 2)
    *before_a_write, after_last_write = (
        restarted() for _ in range(len(OUTPUT_TABLES[stream]) + 1)
    )
    for job, name in zip(before_a_write, OUTPUT_TABLES[stream], strict=True):
        getattr(job, name).append = getattr(job, name).replace = crash
    after_last_write.apply = lambda batch: crash(stream.apply(after_last_write, batch))
    for job in (*before_a_write, after_last_write):
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.catch_up(landing, checkpoint)

    job = restarted()
    job.catch_up(landing, checkpoint)
    assert_matches_sql(getattr(job, result).read(), sql, awkward_dir)

    settled = data_files(*job.tables)
    deliver(0)
    job.catch_up(landing, checkpoint)
    assert data_files(*job.tables) == settled


@pytest.mark.parametrize(
    ("stream", "target"),
    [(EmployeeDimensionStream, "dim_employee"), (PayrollFactStream, "fact_payroll")],
)
def test_a_stream_carries_on_from_a_batch_load(
    spark, database, medium_dir, landing, checkpoint, stream, target
):
    feeds, _, sql = STREAMS[stream]
    sources = read_sources(spark, medium_dir, feeds)
    loaded = sources.recorded_before(date(2024, 6, 1))
    table = load_target(database, target, loaded)
    with pytest.raises(SourceError, match="already filled"):
        stream(database)

    for feed in feeds:
        landing.deliver(
            feed,
            sources[feed].filter(
                "recorded_at >= '2024-06-01' OR month(recorded_at) = 3"
            ),
        )
    stream(database, loaded).catch_up(landing, checkpoint)
    assert_matches_sql(table.read(), sql, medium_dir)


def test_new_days_are_appended_and_a_late_correction_rewrites_one_day(
    spark, database, frame
):
    def readings(*rows):
        return frame(
            "employee_id BIGINT, work_date DATE, hours_worked DECIMAL(9,3)", rows
        )

    job = WorkFactStream(
        database,
        Sources(spark, {"employees": frame("employee_id BIGINT", [(1,), (2,)])}),
    )
    job.apply(readings((1, "2024-03-04", 8), (1, "2024-03-05", 4)))
    first = data_files(job.fact)
    job.apply(readings((2, "2024-03-04", 8), (1, "2024-03-06", 8)))
    second = data_files(job.fact)
    job.apply(readings((1, "2024-03-04", 3), (1, "2024-03-05", 7)))
    assert first < second
    assert [path.parent.name for path in second - data_files(job.fact)] == [
        "work_date=2024-03-05"
    ]
    assert_rows(
        job.fact.read().select(F.day("work_date"), "hours_worked"),
        [(4, 8), (4, 8), (5, 7), (6, 8)],
    )


def test_a_longer_streak_leaves_those_of_other_months_unwritten(database, frame):
    def days(employee, month, count):
        return frame(
            "employee_id BIGINT, work_date DATE",
            [(employee, date(2024, month, n + 1)) for n in range(count)],
        )

    job = WorkStreakStream(database)
    job.apply(days(1, 1, 6).union(days(1, 5, 6)).union(days(2, 6, 6)))
    before = data_files(*job.tables)
    job.apply(days(1, 5, 7))
    assert [path.parent.name for path in before - data_files(*job.tables)] == [
        "month_no=202405"
    ]
    assert_rows(
        job.streaks.read().select(F.month("last_day"), "day_count"),
        [(1, 6), (5, 7), (6, 6)],
    )


def test_a_crash_between_appending_and_rewriting_loses_no_streak(database, frame):
    def days(numbers):
        return frame(
            "employee_id BIGINT, work_date DATE",
            [(1, date(2024, 1, 1) + timedelta(n)) for n in numbers],
        )

    job = WorkStreakStream(database)
    job.apply(days(range(152)))
    job.streaks.replace = crash
    with pytest.raises(OSError, match="power cut"):
        job.apply(days([152]))
    WorkStreakStream(database).apply(days([152]))
    assert_rows(job.streaks.read(), [(1, date(2024, 1, 1), date(2024, 6, 1), 153)])


def test_a_long_running_stream_keeps_few_old_folders(
    spark, database, frame, tmp_path, checkpoint
):
    landing = Landing(spark, str(tmp_path / "landing"), max_files_per_batch=1)
    for n in range(1, 8):
        versions = [
            (payroll_id, 1, None, None, n, 0, date(2024, 1, n)) for payroll_id in (0, n)
        ]
        landing.deliver(
            "payroll_transactions",
            frame(SOURCE_SCHEMAS["payroll_transactions"], versions).coalesce(1),
        )
    job = PayrollFactStream(database)
    job.start(landing, checkpoint, keep_superseded=2).awaitTermination()
    assert [len(table.superseded_folders()) for table in job.tables] == [2, 2]
    assert len(list(local_path(database.root).rglob("*.parquet"))) == 6

    restarted = PayrollFactStream(
        Database.ensure(spark, unique_name("test"), database.root)
    )
    assert_rows(
        restarted.fact.read().select("payroll_id", "gross_pay"),
        [(0, 7), *((n, n) for n in range(1, 8))],
    )


def test_a_late_day_joins_streaks_that_reach_far_beyond_its_month(
    database, frame, landing, checkpoint
):
    def day(number):
        return date(2023, 9, 1) + timedelta(days=number)

    job = WorkStreakStream(database)
    query = job.start(landing, checkpoint, interval="0 seconds")

    def deliver(*numbers):
        readings = [(1, 1, day(number), 8, 1, None, "2024-07-01") for number in numbers]
        landing.deliver(
            "attendance", frame(SOURCE_SCHEMAS["attendance"], readings).coalesce(1)
        )
        query.processAllAvailable()

    try:
        deliver(*range(121), *range(122, 127), *range(128, 250))
        assert_rows(
            job.streaks.read(),
            [(1, day(0), day(120), 121), (1, day(128), day(249), 122)],
        )
        deliver(121)
        assert_rows(
            job.streaks.read(),
            [(1, day(0), day(126), 127), (1, day(128), day(249), 122)],
        )
        deliver(127)
        assert_rows(job.streaks.read(), [(1, day(0), day(249), 250)])
    finally:
        query.stop()


def test_a_timesheet_counts_once_across_crashes_and_a_lost_checkpoint(
    database, frame, landing, checkpoint, tmp_path
):
    def restarted():
        return TimesheetStream(database, frame("employee_id BIGINT", [(1,)]))

    def upload(name, *lines):
        with open(f"{landing.folder(FEED)}/{name}", "w") as file:
            print("Employee_ID,work_date,hours_worked", *lines, sep="\n", file=file)

    lines = ("1,2024-01-05,7.505", "1,2024-01-05,7.505", "2,2024-01-05,8", "")
    upload("first.csv", *lines)
    restarted().catch_up(landing, checkpoint)
    upload("resent.csv", *lines)
    upload("bare.csv")
    job = restarted()
    job.receipts.append = crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(landing, checkpoint)

    for progress in (checkpoint, str(tmp_path / "new checkpoint")):
        job = restarted()
        job.catch_up(landing, progress)
        receipt = (2, 2, Decimal("15.02"))
        assert_rows(
            job.receipts.read(),
            [("first.csv", *receipt), ("resent.csv", *receipt), ("bare.csv", 0, 0, 0)],
        )
        assert job.lines.entries.read().count() == 4
        rejected = job.lines.quarantine.read().select("line_no", "verdict", "line_text")
        assert_rows(rejected, [(4, "unknown_employee", lines[2]), (5, "blank", "")] * 2)

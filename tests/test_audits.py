"""Tests for audits and reports, using small inputs with hand-computed expected results."""

from datetime import date, timedelta

from starmart.audits.loading import check_integrity, find_feed_volume_anomalies
from starmart.audits.payments import corrected_payments
from starmart.reports.leave import absence_frequency
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.sources.source_set import Sources
from starmart.storage.spec import TableSpec
from tests.comparison import assert_rows


def test_stalled_feed_is_reported_daily_until_run_date(spark, frame):
    attendance_df = frame(
        "recorded_at TIMESTAMP_NTZ",
        [(date(2024, 5, 1) + timedelta(days=n),) for n in range(40)] * 12,
    )
    feeds = Sources(spark, {"attendance": attendance_df})
    expected_anomalies = [
        ("attendance", date(2024, 6, day), 0, 12) for day in (10, 11, 12)
    ]
    assert_rows(
        find_feed_volume_anomalies(feeds, date(2024, 6, 13)), expected_anomalies
    )
    assert_rows(find_feed_volume_anomalies(feeds, date(2024, 6, 5)), [])


def test_versions_with_same_timestamp_are_not_corrections(frame):
    versions = [
        (1, 100, 1),
        (1, 120, 1),
        (2, 100, 1),
        (2, 120, 1),
        (2, 90, 4),
        (3, 50, 1),
        (3, 70, 1),
        (3, 70, 9),
    ]
    rows = [
        (payroll_id, 7, None, None, gross, 10, date(2024, 1, day))
        for payroll_id, gross, day in versions
    ]
    assert_rows(
        corrected_payments(frame(SOURCE_SCHEMAS["payroll_transactions"], rows)),
        [(2, 7, 120, 90, 10, 10, 3)],
    )


def test_absence_frequency_uses_latest_leave_record_per_day(frame):
    leave_records = [
        (1, 1, "2024-03-04", 8, "sick", "2024-03-04"),
        (2, 1, "2024-03-04", 8, "annual", "2024-03-20"),
        (3, 2, "2024-03-04", 8, "annual", "2024-02-01"),
        (4, 2, "2024-03-04", 8, " Sick", "2024-03-05"),
        (5, 2, "2024-04-08", 8, "sick", "2024-04-08"),
        (6, 2, "2024-05-06", 8, "sick", "2024-05-06"),
        (7, 2, "2024-05-06", 0, "sick", "2024-05-07"),
    ]
    assert_rows(
        absence_frequency(
            frame(SOURCE_SCHEMAS["leave_records"], leave_records), date(2024, 7, 1)
        ),
        [(2, 2, 2, 8)],
    )


def test_integrity_audit_counts_each_violation_type(database, frame):
    # This star schema intentionally contains duplicate keys, and null and orphaned foreign keys.
    day, unmatched_day = "2024-01-05", "2024-01-06"
    fact_rows = [
        ("a", day, "j"),
        ("a", day, "j"),
        ("a", day, None),
        ("lost", day, "gone"),
        ("lost", unmatched_day, "j"),
    ]
    table_data = {
        "dim_employee": (
            "employee_hk STRING",
            ("employee_hk",),
            [("a",), ("a",), ("b",)],
        ),
        "dim_job": ("job_hk STRING", ("job_hk",), [("j",)]),
        "dim_date": ("date_value DATE", ("date_value",), [(day,)]),
        "fact_employee_work": (
            "employee_hk STRING, work_date DATE, job_hk STRING",
            ("employee_hk", "work_date"),
            fact_rows,
        ),
    }
    tables = {}
    for name, (schema, keys, rows) in table_data.items():
        tables[name] = database.table(TableSpec(name, schema, keys))
        tables[name].append(frame(schema, rows))
    assert_rows(
        check_integrity(tables).filter("failing_rows > 0"),
        [
            ("dim_employee", "repeated key", 1),
            ("fact_employee_work", "repeated key", 2),
            ("fact_employee_work", "dangling employee_hk", 2),
            ("fact_employee_work", "null job_hk", 1),
            ("fact_employee_work", "dangling job_hk", 1),
            ("fact_employee_work", "dangling work_date", 1),
        ],
    )

import random
import statistics
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from starmart.operators.changes import changed_rows
from starmart.operators.dedup import deduplicate_latest, deduplicate_by_max
from starmart.operators.intervals import merge_intervals
from starmart.operators.medians import median_bounds
from starmart.operators.running import LastBefore, NextValue, SumBefore, scan_groups
from starmart.operators.salting import NO_SALT, Salting
from starmart.reports.payroll import year_to_date
from starmart.reports.payroll_sql import PAYROLL_YEAR_TO_DATE_SQL
from starmart.sources.extracts import read_extract, read_sources
from starmart.warehouse.history import build_employee_history
from starmart.warehouse.history_sql import DIM_EMPLOYEE_HISTORY_SQL
from tests.awkward_extracts import HOT_EMPLOYEE_ID
from tests.comparison import assert_matches_sql, assert_rows, largest_partition_share


def test_deduplicate_by_max_keeps_greatest_row_per_key(frame):
    rows = [
        (1, "a", 9),
        (1, "b", None),
        (1, None, 10),
        (None, "～", 2),
        (None, "😀", 1),
        (2, None, None),
    ] * 2
    assert_rows(
        deduplicate_by_max(frame("k INT, s STRING, n INT", rows), ["k"]),
        [(1, "b", None), (None, "😀", 1), rows[-1]],
    )


def test_deduplicate_by_max_handles_key_only_table(frame):
    assert_rows(
        deduplicate_by_max(frame("a INT, b INT", [(1, None), (1, None)]), ["a", "b"]),
        [(1, None)],
    )


def test_deduplicate_latest_orders_by_recorded_at_then_by_value(frame):
    versions = frame(
        "k INT, s STRING, recorded_at INT",
        [(1, "z", 1), (1, None, 2), (2, "a", 5), (2, "b", 5)],
    )
    assert_rows(deduplicate_latest(versions, "k"), [(1, None, 2), (2, "b", 5)])
    assert_rows(
        deduplicate_latest(versions.drop("recorded_at"), "k"), [(1, "z"), (2, "b")]
    )


def test_changed_rows_treats_nulls_as_equal(frame):
    before = frame("k INT, v STRING", [(1, None), (2, "b"), (3, "c"), (None, None)])
    after = frame("k INT, v STRING", [(1, None), (2, None), (4, "d"), (None, None)])
    upserts = [(2, None, "updated"), (4, "d", "inserted")]
    assert_rows(changed_rows(before, after, ["k"]), [*upserts, (3, "c", "deleted")])
    assert_rows(changed_rows(before, after, ["k"], deletes=False), upserts)


def test_merges_nested_duplicate_and_adjacent_intervals(frame):
    def make_interval(*days):
        return (1, *(date(2024, 1, day) for day in days))

    intervals = [
        make_interval(1, 9),
        make_interval(2, 3),
        make_interval(10, 10),
        make_interval(12, 13),
        make_interval(12, 13),
    ]
    assert_rows(
        merge_intervals(frame("k INT, a DATE, b DATE", intervals), "k", "a", "b"),
        [make_interval(1, 10), make_interval(12, 13)],
    )


def test_median_bounds_match_low_and_high_medians(frame):
    rng = random.Random(3)
    groups = {
        key: [Decimal(rng.randint(-spread, spread)) / 100 for _ in range(size)]
        for key, size, spread in [
            (None, 1, 5),
            (1, 2, 10**11),
            (2, 501, 10**6),
            (3, 500, 3),
            (4, 40, 10**9),
            (5, 6, 0),
        ]
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(6, None)]
    assert_rows(
        median_bounds(frame("k INT, v DECIMAL(12,2)", rows), ["k"], "v"),
        [
            (key, len(v), statistics.median_low(v), statistics.median_high(v))
            for key, v in groups.items()
        ],
    )


@pytest.mark.parametrize(
    "salting", [NO_SALT, Salting({1: 4, None: 2}), Salting(default=2)]
)
def test_scan_groups_matches_python_reference(frame, salting):
    rng = random.Random(5)
    rows = [
        (
            rng.choice([None, 1, 1, 1, 2]),
            n,
            rng.randrange(9) if rng.random() < 0.04 else None,
        )
        for n in range(600)
    ]
    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        next_position = next((p for k, p, _ in rows if k == key and p > position), None)
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                preceding[-1] if preceding else None,
                next_position,
            )
        )
    scans = {
        "total": SumBefore("v"),
        "previous": LastBefore("v"),
        "following": NextValue("p"),
    }
    assert_rows(
        scan_groups(frame("k INT, p INT, v INT", rows), ["k"], ["p"], scans, salting),
        expected,
    )


def test_scan_groups_spreads_hot_key_across_partitions(spark):
    df = spark.range(90_000).withColumn(
        "k", when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    )
    assert (
        largest_partition_share(
            scan_groups(df, ["k"], ["id"], {"total": SumBefore("id")})
        )
        < 0.2
    )


def test_salting_hot_employee_key_preserves_results(spark, awkward_dir):
    salting = Salting({HOT_EMPLOYEE_ID: 8})
    payroll = read_extract(spark, awkward_dir, "payroll_transactions")
    assert_matches_sql(
        year_to_date(payroll, salting), PAYROLL_YEAR_TO_DATE_SQL, awkward_dir
    )
    versions = build_employee_history(read_sources(spark, awkward_dir), salting)
    assert_matches_sql(versions, DIM_EMPLOYEE_HISTORY_SQL, awkward_dir)

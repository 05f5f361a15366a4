"""Test physical plan structure at scale, and that results do not depend on the chosen plan."""

import re

import pytest

from starmart.audits.payments import payroll_audit_sample
from starmart.operators import asof, salting
from starmart.operators.asof import LookupPlan
from starmart.plans.data_model import read_model_file
from starmart.plans.model_load import STAR_MODEL, build_target, load_model
from starmart.reports.payroll import pay_gap_by_job, top_earners_by_department
from starmart.sources.extracts import read_sources
from starmart.warehouse.dimensions import dim_employee, dim_job
from starmart.warehouse.facts import build_payroll_star, fact_employee_work
from starmart.warehouse.lookups import attendance_job_asof, join_small_left_input
from starmart.warehouse.table_loads import (
    fact_employee_work_load,
    fact_payroll_star,
    load_target,
)
from tests.comparison import assert_matches_sql, physical_plan
from tests.test_jobs_against_sql import EXPECTED_SQL


def executed_operators(df) -> list[str]:
    """Execute ``df`` and return one line per operator in its final plan. A reused shuffle appears only once."""
    df.collect()
    plan = physical_plan(df, "simple").partition("== Initial Plan ==")[0]
    return [re.sub(r"^[ :+-]*(\*\(\d+\) )?", "", line) for line in plan.splitlines()]


def count(operators: list[str], pattern: str) -> int:
    return sum(bool(re.match(pattern, line)) for line in operators)


@pytest.fixture(params=["shuffle", "sort"])
def large_history(request, monkeypatch, no_broadcasts):
    if request.param == "sort":
        monkeypatch.setattr(asof, "MAX_JOINED_ROWS_PER_KEY", 0)


@pytest.mark.usefixtures("large_history")
def test_work_fact_scans_and_aggregates_attendance_once(spark, small_dir):
    operators = executed_operators(fact_employee_work(read_sources(spark, small_dir)))
    assert count(operators, r"FileScan.*hours_worked") == 1
    assert count(operators, r"Exchange hashpartitioning\(employee_id\S* work_date") == 1
    assert count(operators, r"BroadcastExchange|Exchange SinglePartition") == 0


def test_work_fact_scans_attendance_once_with_broadcast_joins(spark, small_dir):
    operators = executed_operators(fact_employee_work(read_sources(spark, small_dir)))
    assert count(operators, "BroadcastHashJoin") > 0
    assert count(operators, r"FileScan.*hours_worked") == 1
    assert count(operators, r"Exchange hashpartitioning\(employee_id\S* work_date") == 1


def test_date_filter_on_published_work_fact_prunes_partitions(
    spark, database, small_dir
):
    fact_df = spark.table(
        load_target(database, "fact_employee_work", read_sources(spark, small_dir)).name
    )
    assert fact_df.columns == [
        "work_date",
        "employee_hk",
        "job_hk",
        "hours_worked",
        "leave_hours",
    ]
    for predicate in ("work_date = '2024-03-04'", "work_date >= '2024-03-04'"):
        assert re.search(
            r"PartitionFilters: \[.*work_date.* 2024-03-04",
            physical_plan(fact_df.filter(predicate)),
        )


@pytest.mark.usefixtures("large_history")
def test_model_work_fact_aggregates_first_and_hashes_keys_last(
    spark, database, small_dir
):
    sources = read_sources(spark, small_dir)
    model = {table.name: table for table in read_model_file(spark, STAR_MODEL)}
    dimensions = load_model(
        database, [model["dim_employee"], model["dim_job"]], sources
    )
    fact_df = build_target(model["fact_employee_work"], sources, dimensions)
    operators = executed_operators(fact_df)
    scan_index = next(
        i for i, line in enumerate(operators) if line.startswith("FileScan")
    )
    shuffles = [line for line in operators[:scan_index] if line.startswith("Exchange")]
    assert "hours_worked" in operators[scan_index]
    assert count(operators, r"FileScan.*hours_worked") == 1
    assert len(shuffles) <= 3
    assert not [line for line in shuffles if "sha2" in line or "job_hk" in line]
    assert "sha2(cast(employee_hk" in physical_plan(fact_df)


def test_lookup_plan_ignores_duplicates_when_measuring_history(spark):
    duplicates_df, versions_df = (
        spark.range(300).selectExpr("1 AS key", f"{start_expr} AS start")
        for start_expr in ("7", "id")
    )
    assert [
        LookupPlan.measure("key", [history_df]).method
        for history_df in (duplicates_df, versions_df)
    ] == ["broadcast", "sort"]


@pytest.mark.usefixtures("large_history")
def test_three_lookups_share_one_shuffle_of_skewed_payroll(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(salting, "_MIN_SAMPLED_ROWS", 1)
    operators = executed_operators(build_payroll_star(read_sources(spark, awkward_dir)))
    assert count(operators, r"Exchange hashpartitioning\(employee_id\S* _bucket") == 1


@pytest.mark.usefixtures("large_history")
@pytest.mark.parametrize(
    "job",
    [fact_employee_work_load, fact_payroll_star, pay_gap_by_job],
    ids=lambda job: job.__name__,
)
def test_all_lookup_plans_return_same_rows(spark, awkward_dir, monkeypatch, job):
    monkeypatch.setattr(salting, "_MIN_SAMPLED_ROWS", 1)
    assert_matches_sql(job(spark, awkward_dir), EXPECTED_SQL[job], awkward_dir)


@pytest.mark.usefixtures("no_broadcasts")
def test_employee_dimension_shuffles_each_source_once(spark, small_dir):
    assert (
        count(
            executed_operators(dim_employee(read_sources(spark, small_dir))), "Exchange"
        )
        == 3
    )


def test_columns_not_needed_for_tiebreaking_are_pruned(spark, small_dir):
    assert "job_summary" not in physical_plan(dim_job(read_sources(spark, small_dir)))


@pytest.mark.parametrize(
    "job", [attendance_job_asof, join_small_left_input], ids=lambda job: job.__name__
)
def test_small_lookups_are_broadcast_without_shuffling_attendance(
    spark, small_dir, job
):
    operators = executed_operators(job(spark, small_dir))
    operators_above_scan = operators[
        : next(i for i, line in enumerate(operators) if line.startswith("FileScan"))
    ]
    assert (
        count(operators_above_scan, "BroadcastHashJoin"),
        count(operators_above_scan, "Exchange"),
    ) == (1, 0)


@pytest.mark.parametrize(
    "job",
    [top_earners_by_department, payroll_audit_sample],
    ids=lambda job: job.__name__,
)
def test_rank_limit_is_applied_before_shuffle(spark, small_dir, job):
    assert (
        count(executed_operators(job(spark, small_dir)), r"WindowGroupLimit.*Partial")
        == 1
    )

"""Test every job that produces exact results against its reference SQL query."""

import pytest
from pyspark.sql import DataFrameWriter

from starmart.audits import (
    loading,
    loading_sql,
    payments,
    payments_sql,
    sources,
    sources_sql,
    work,
    work_sql,
)
from starmart.models import forecasts, forecasts_sql, identity, identity_sql
from starmart.plans import (
    assignments,
    assignments_sql,
    load_runs,
    load_runs_sql,
    model_load,
    model_load_sql,
)
from starmart.reports import (
    headcount,
    headcount_sql,
    hours,
    hours_sql,
    leave,
    leave_sql,
    organisation,
    organisation_sql,
    payroll,
    payroll_sql,
)
from starmart.storage.table import Table
from starmart.streaming import (
    attendance,
    attendance_sql,
    timesheets,
    timesheets_sql,
    warehouse,
)
from starmart.timesheets import intake, intake_sql
from starmart.warehouse import (
    cleaning,
    cleaning_sql,
    history,
    history_sql,
    incremental,
    incremental_sql,
    lookups,
    lookups_sql,
    table_loads,
    table_loads_sql,
)
from tests.comparison import assert_matches_sql, physical_plan

EXPECTED_SQL = {
    load_runs.warehouse_full_load: load_runs_sql.WAREHOUSE_FULL_LOAD_SQL,
    load_runs.warehouse_scheduled_load: load_runs_sql.WAREHOUSE_SCHEDULED_LOAD_SQL,
    load_runs.warehouse_restart: load_runs_sql.WAREHOUSE_RESTART_SQL,
    load_runs.warehouse_missing_sources: load_runs_sql.WAREHOUSE_MISSING_SOURCES_SQL,
    load_runs.source_set_load: load_runs_sql.SOURCE_SET_LOAD_SQL,
    load_runs.leaver_data_purge: load_runs_sql.PURGED_WAREHOUSE_SQL,
    assignments.partitioned_dimension_upsert: assignments_sql.UPSERTED_ASSIGNMENTS_SQL,
    model_load.model_driven_tables: model_load_sql.MODEL_DRIVEN_TABLES_SQL,
    model_load.model_driven_warehouse: model_load_sql.MODEL_DRIVEN_WAREHOUSE_SQL,
    table_loads.dim_employee_load: table_loads_sql.DIM_EMPLOYEE_SQL,
    table_loads.dim_department_load: table_loads_sql.DIM_DEPARTMENT_SQL,
    table_loads.dim_job_load: table_loads_sql.DIM_JOB_SQL,
    table_loads.dim_location_load: table_loads_sql.DIM_LOCATION_SQL,
    table_loads.dim_date_load: table_loads_sql.DIM_DATE_SQL,
    table_loads.fact_employee_work_load: table_loads_sql.FACT_EMPLOYEE_WORK_SQL,
    table_loads.fact_payroll_load: table_loads_sql.FACT_PAYROLL_SQL,
    table_loads.fact_payroll_star: table_loads_sql.FACT_PAYROLL_STAR_SQL,
    table_loads.fact_employee_month_load: table_loads_sql.FACT_EMPLOYEE_MONTH_SQL,
    incremental.dim_employee_upsert: incremental_sql.DIM_EMPLOYEE_UPSERT_SQL,
    incremental.fact_work_lookback_append: incremental_sql.FACT_WORK_LOOKBACK_APPEND_SQL,
    incremental.fact_payroll_plain_append: incremental_sql.FACT_PAYROLL_PLAIN_APPEND_SQL,
    incremental.fact_payroll_dedup_append: incremental_sql.FACT_PAYROLL_DEDUP_APPEND_SQL,
    incremental.fact_work_restatement: incremental_sql.FACT_WORK_RESTATEMENT_SQL,
    incremental.late_employee_placeholders: incremental_sql.LATE_EMPLOYEE_PLACEHOLDERS_SQL,
    incremental.monthly_hours_refresh: incremental_sql.MONTHLY_HOURS_REFRESH_SQL,
    history.dim_employee_history: history_sql.DIM_EMPLOYEE_HISTORY_SQL,
    history.job_history_timeline: history_sql.JOB_HISTORY_TIMELINE_SQL,
    lookups.attendance_job_asof: lookups_sql.ATTENDANCE_JOB_ASOF_SQL,
    lookups.payroll_job_asof_no_end: lookups_sql.PAYROLL_JOB_ASOF_NO_END_SQL,
    lookups.join_skewed_keys: lookups_sql.READINGS_WITH_ENTRIES_SQL,
    lookups.join_small_left_input: lookups_sql.SITES_WITH_READINGS_SQL,
    lookups.join_small_right_input: lookups_sql.SPELLS_WITH_TITLES_SQL,
    cleaning.standardize_personal_fields: cleaning_sql.STANDARDIZE_PERSONAL_FIELDS_SQL,
    cleaning.composite_hash_key: cleaning_sql.COMPOSITE_HASH_KEY_SQL,
    cleaning.salary_safe_cast: cleaning_sql.SALARY_SAFE_CAST_SQL,
    intake.timesheet_text_scan: intake_sql.TIMESHEET_TEXT_SCAN_SQL,
    intake.timesheet_csv_read: intake_sql.TIMESHEET_CSV_READ_SQL,
    intake.timesheet_validated_load: intake_sql.TIMESHEET_VALIDATED_LOAD_SQL,
    sources.source_column_profile: sources_sql.SOURCE_COLUMN_PROFILE_SQL,
    sources.duplicate_key_audit: sources_sql.DUPLICATE_KEY_AUDIT_SQL,
    sources.orphan_reference_audit: sources_sql.ORPHAN_REFERENCE_AUDIT_SQL,
    sources.approx_hot_keys: sources_sql.DOMINANT_EMPLOYEE_IDS_SQL,
    work.work_fact_reconciliation: work_sql.WORK_FACT_RECONCILIATION_SQL,
    work.leave_without_attendance: work_sql.LEAVE_WITHOUT_ATTENDANCE_SQL,
    work.lookback_missed_rows: work_sql.LOOKBACK_MISSED_ROWS_SQL,
    work.job_history_flaws: work_sql.JOB_HISTORY_FLAWS_SQL,
    payments.payments_outside_employment: payments_sql.PAYMENTS_OUTSIDE_EMPLOYMENT_SQL,
    payments.payroll_outliers: payments_sql.PAYROLL_OUTLIERS_SQL,
    payments.payroll_audit_sample: payments_sql.PAYROLL_AUDIT_SAMPLE_SQL,
    payments.payroll_corrections: payments_sql.PAYROLL_CORRECTIONS_SQL,
    loading.load_row_counts: loading_sql.LOAD_ROW_COUNTS_SQL,
    loading.warehouse_integrity_audit: loading_sql.WAREHOUSE_INTEGRITY_AUDIT_SQL,
    loading.feed_volume_alerts: loading_sql.FEED_VOLUME_ALERTS_SQL,
    hours.hours_by_job_month: hours_sql.HOURS_BY_JOB_MONTH_SQL,
    hours.star_views_query: hours_sql.HOURS_BY_WEEKDAY_AND_GENDER_SQL,
    hours.weekly_overtime: hours_sql.WEEKLY_OVERTIME_SQL,
    hours.rolling_hours: hours_sql.ROLLING_HOURS_SQL,
    leave.leave_spells: leave_sql.LEAVE_SPELLS_SQL,
    leave.leave_hours_by_type: leave_sql.LEAVE_HOURS_BY_TYPE_SQL,
    leave.sick_absence_frequency: leave_sql.SICK_ABSENCE_FREQUENCY_SQL,
    headcount.headcount_by_job_month: headcount_sql.HEADCOUNT_BY_JOB_MONTH_SQL,
    headcount.turnover_by_department: headcount_sql.TURNOVER_BY_DEPARTMENT_SQL,
    headcount.hire_cohort_retention: headcount_sql.HIRE_COHORT_RETENTION_SQL,
    headcount.job_transitions: headcount_sql.JOB_TRANSITIONS_SQL,
    payroll.payroll_cost_cube: payroll_sql.PAYROLL_COST_CUBE_SQL,
    payroll.payroll_year_to_date: payroll_sql.PAYROLL_YEAR_TO_DATE_SQL,
    payroll.labour_cost_per_hour: payroll_sql.LABOUR_COST_PER_HOUR_SQL,
    payroll.payroll_site_allocation: payroll_sql.PAYROLL_SITE_ALLOCATION_SQL,
    payroll.pay_gap_by_job: payroll_sql.PAY_GAP_BY_JOB_SQL,
    payroll.top_earners_by_department: payroll_sql.TOP_EARNERS_BY_DEPARTMENT_SQL,
    organisation.reporting_lines: organisation_sql.REPORTING_LINES_SQL,
    organisation.manager_team_hours: organisation_sql.MANAGER_TEAM_HOURS_SQL,
    organisation.department_tree_payroll: organisation_sql.DEPARTMENT_TREE_PAYROLL_SQL,
    warehouse.stream_work_fact: table_loads_sql.FACT_EMPLOYEE_WORK_SQL,
    warehouse.stream_dim_employee: table_loads_sql.DIM_EMPLOYEE_SQL,
    warehouse.stream_payroll_fact: table_loads_sql.FACT_PAYROLL_SQL,
    timesheets.stream_timesheet_files: timesheets_sql.TIMESHEET_RECEIPTS_SQL,
    attendance.stream_site_hourly_entries: attendance_sql.SITE_HOURLY_ENTRIES_SQL,
    attendance.stream_leave_attendance_match: attendance_sql.LEAVE_ATTENDANCE_MATCH_SQL,
    attendance.stream_work_streaks: attendance_sql.WORK_STREAKS_SQL,
    identity.same_person_clusters: identity_sql.SAME_PERSON_CLUSTERS_SQL,
    forecasts.headcount_projection: forecasts_sql.HEADCOUNT_PROJECTION_SQL,
}
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL, ids=lambda job: job.__name__
)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame as it is written to files or appended to a table."""
    plans = []

    def with_plan_capture(method):
        def wrapper(self, df):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return method(self, df)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter, "__init__", with_plan_capture(DataFrameWriter.__init__)
    )
    monkeypatch.setattr(Table, "append", with_plan_capture(Table.append))
    return plans


@parametrize_jobs
def test_job_matches_sql_on_typical_extracts(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), EXPECTED_SQL[job], medium_dir)


@parametrize_jobs
@pytest.mark.usefixtures("no_broadcasts")
def test_job_matches_sql_on_edge_cases_with_scalable_plans(
    spark, awkward_dir, written_plans, job
):
    result = job(spark, awkward_dir)
    plans = "".join([*written_plans, physical_plan(result)])
    assert not [name for name in FORBIDDEN_OPERATORS if name in plans]
    assert_matches_sql(result, EXPECTED_SQL[job], awkward_dir)


def test_written_plans_capture_transformations_upstream_of_stored_tables(
    spark, small_dir, written_plans
):
    for job, source_column in (
        (table_loads.dim_job_load, "job_title"),
        (table_loads.fact_payroll_load, "tax_amount"),
    ):
        assert "Aggregate" not in physical_plan(job(spark, small_dir))
        assert any(
            "Aggregate" in plan and source_column in plan for plan in written_plans
        )

import hashlib
import json
import logging
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from starmart.config import (
    CONFIG_SETTING,
    RECURRING_CONFIG,
    STANDARD_CONFIG,
    ConfigurationError,
    read_config,
)
from starmart.plans.batch_load import create_targets, load_sources, run_load
from starmart.plans.load_runs import (
    extracts_config,
    compute_control_totals,
    warehouse_restart,
)
from starmart.plans.load_runs_sql import TARGETS, WAREHOUSE_FULL_LOAD_SQL
from starmart.session import session_settings
from starmart.sources.catalog import expose_views, scan_sources
from starmart.sources.source_set import SourceError, Sources, lower_case_columns
from starmart.storage.scratch import unique_name
from starmart.storage.spec import TableSpec
from starmart.warehouse.dimensions import dim_date
from starmart.warehouse.facts import fact_employee_work, fact_payroll
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    physical_plan,
)


def digest(business_key: int) -> str:
    return hashlib.sha256(str(business_key).encode()).hexdigest()


def test_load_writes_targets_logs_counts_and_is_idempotent(spark, awkward_dir, caplog):
    caplog.set_level(logging.INFO, "starmart")
    tuning = {"salt_buckets": 4, "shuffle_partitions": 3, "broadcast_threshold": -1}
    config = extracts_config(spark, awkward_dir, settings=tuning)
    run_load(spark, config)
    run_load(spark, config)
    for name, sql in TARGETS.items():
        assert_matches_sql(
            spark.table(f"{config.target_database}.{name}"), sql, awkward_dir
        )
        assert f".{name}: " in caplog.text
    assert "source attendance: read 2750 rows" in caplog.text
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("stop_after", ["dim_job", "fact_payroll"])
def test_restart_after_interruption_matches_full_load(spark, small_dir, stop_after):
    summary_df = warehouse_restart(spark, small_dir, stop_after).drop("rows_at_stop")
    assert_matches_sql(summary_df, WAREHOUSE_FULL_LOAD_SQL, small_dir)


def test_targets_without_sources_are_unchanged(spark, small_dir):
    config = extracts_config(spark, small_dir)
    totals_before = collect_multiset(
        compute_control_totals(run_load(spark, config).tables).filter(
            "target_table <> 'dim_employee'"
        )
    )
    result = run_load(
        spark, replace(config, source_tables=(f"{config.source_database}.employees",))
    )
    assert result.loaded == ("dim_employee",)
    assert (
        collect_multiset(
            compute_control_totals(result.tables).filter(
                "target_table <> 'dim_employee'"
            )
        )
        == totals_before
    )


def test_employees_source_is_required(spark, small_dir):
    with pytest.raises(SourceError, match="employees is absent"):
        run_load(spark, extracts_config(spark, small_dir, sources=["attendance"]))


def test_missing_column_error_names_table_and_column(spark, frame):
    missing_date_df = frame("employee_id INT, hours_worked INT", [(1, 8)])
    tables = {"employees": frame("employee_id INT", []), "attendance": missing_date_df}
    assert dim_date(Sources(spark, tables)).isEmpty()
    with pytest.raises(SourceError, match="attendance lacks the column work_date"):
        fact_employee_work(Sources(spark, tables))


def test_yaml_config_supports_ddl_table_suffix_and_mixed_case_columns(
    spark, database, frame, tmp_path
):
    yaml = pytest.importorskip("yaml")
    frame("Employee_ID INT", [(1,), (2,)]).write.saveAsTable(
        f"{database.name}.employees_v2"
    )
    frame(
        "JOB_ID INT, Job_Title STRING", [(1, " Cook "), (2, "Hidden")]
    ).write.saveAsTable(f"{database.name}.jobs_v2")
    target_db = unique_name("test")
    raw_config = {
        "source_database": database.name,
        "target_database": target_db,
        "table_suffix": "_v2",
        "source_filters": {f"{database.name}.jobs_v2": "job_id < 2"},
        "target_tables": [
            {
                "name": "dim_job_v2",
                "ddl": f"CREATE TABLE {target_db}.dim_job_v2 (job_hk STRING, job_title STRING)",
            },
            {"name": "dim_employee_v2", "columns": "employee_id INT", "keys": []},
            {"name": "dim_date_v2"},
        ],
    }
    (tmp_path / "load.yml").write_text(yaml.safe_dump(raw_config))
    with session_settings(spark, {CONFIG_SETTING: (tmp_path / "load.yml").as_uri()}):
        run_load(spark)
        run_load(spark)
    assert_rows(spark.table(f"{target_db}.dim_job_v2"), [(digest(1), "Cook")])
    assert_rows(spark.table(f"{target_db}.dim_employee_v2"), [(1,), (2,)] * 2)
    assert not spark.catalog.tableExists(f"{target_db}.dim_date_v2")


def test_ddl_targets_can_omit_name_and_partition_dimensions(spark, awkward_dir):
    statements = [
        "create table {database}.`dim_job` (job_hk STRING) USING parquet PARTITIONED BY (job_title STRING)",
        "CREATE OR REPLACE VIEW {database}.titles AS SELECT job_hk FROM {database}.dim_job",
    ]
    targets = [{"ddl": statement} for statement in statements]
    config = extracts_config(
        spark, awkward_dir, sources=["employees", "jobs"], target_tables=targets
    )
    run_load(
        spark, replace(config, source_filters={"jobs": "recorded_at < '2024-01-01'"})
    )
    run_load(spark, config)
    # Partition directory names can't distinguish an empty string from null.
    expected_sql = (
        f"SELECT job_hk, nullif(job_title, '') AS job_title FROM ({TARGETS['dim_job']})"
    )
    assert_matches_sql(
        spark.table(f"{config.target_database}.dim_job"), expected_sql, awkward_dir
    )
    assert not spark.table(f"{config.target_database}.titles").isEmpty()


def test_rejects_dimension_without_upsert_support_before_writing(spark, small_dir):
    targets = [
        {
            "ddl": "CREATE TABLE {database}.dim_job (job_hk STRING, job_title STRING) USING json"
        }
    ]
    with pytest.raises(ConfigurationError, match="dim_job can't be upserted"):
        create_targets(
            spark, extracts_config(spark, small_dir, sources=[], target_tables=targets)
        )


def test_config_without_table_definitions_logs_warning(spark, small_dir, caplog):
    config = replace(
        extracts_config(spark, small_dir, sources=[]),
        target_tables=(TableSpec("dim_job"),),
    )
    assert create_targets(spark, config) == {}
    assert "defines no target tables" in caplog.text


def test_invalid_configs_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(ConfigurationError, match="no configuration file is named"):
        run_load(spark)
    with pytest.raises(ConfigurationError, match="absent.toml"):
        read_config(spark, str(tmp_path / "absent.toml"))
    (tmp_path / "typo.json").write_text(json.dumps({"source_filter": {}}))
    with pytest.raises(ConfigurationError, match="unknown settings: source_filter"):
        read_config(spark, STANDARD_CONFIG, str(tmp_path / "typo.json"))
    with pytest.raises(ConfigurationError, match="only by one of its keys"):
        read_config(
            spark,
            STANDARD_CONFIG,
            target_tables=[{"name": "dim_employee", "partition_by_day": "birth_date"}],
        )


def test_targets_support_custom_keys_and_partitioning(spark, awkward_dir):
    targets = [
        {
            "name": "dim_employee",
            "columns": "gender STRING, employee_id BIGINT",
            "keys": ["gender"],
        },
        {"name": "fact_employee_work", "columns": "employee_hk STRING, work_date DATE"},
    ]
    targets[1]["partition_by_day"] = "work_date"
    config = extracts_config(spark, awkward_dir, target_tables=targets)
    run_load(spark, config)
    tables = run_load(spark, config).tables
    projections = {
        "dim_employee": "gender, max(employee_id) AS employee_id",
        "fact_employee_work": "employee_hk, work_date",
    }
    for name, columns in projections.items():
        assert_matches_sql(
            tables[name].read(),
            f"SELECT {columns} FROM ({TARGETS[name]}) GROUP BY ALL",
            awkward_dir,
        )


def test_lookback_filter_is_pushed_down_to_file_scan(spark, small_dir):
    config = extracts_config(
        spark, small_dir, RECURRING_CONFIG, run_date=date(2024, 7, 1)
    )
    plan = physical_plan(fact_employee_work(load_sources(spark, config)))
    assert "GreaterThanOrEqual(work_date,2024-05-27)" in plan
    assert "GreaterThanOrEqual(work_date,2024-05-02)" in plan
    assert "note" not in plan


def test_rejects_conflicting_table_and_column_names(spark, frame):
    with pytest.raises(SourceError, match="both named jobs"):
        scan_sources(spark, ["north.jobs", "south.JOBS"])
    with pytest.raises(SourceError, match="several columns named id"):
        lower_case_columns(frame("ID INT, Id INT", []), "jobs")


def test_expose_views_replaces_existing_view(spark):
    for num_rows in (1, 2):
        expose_views({"numbers": spark.range(num_rows)})
    assert spark.sql("SELECT * FROM numbers").count() == 2


def test_builds_facts_from_unversioned_string_typed_sources(spark, frame):
    attendance = [
        (1, 1, "8"),
        (1, 10, "7.505"),
        (1, 11, "4"),
        (1, 11, "6"),
        (2, 10, None),
        (3, 10, "8"),
        (8, 10, "1"),
    ]
    leave_records = [
        (1, 10, "1"),
        (1, 10, "2"),
        (2, 12, "8"),
        (3, 10, "-1"),
        (3, 10, None),
        (9, 10, "3"),
    ]
    job_history = [
        (1, 10, "2024-01-01", None),
        (1, 20, "2024-02-01", "2024-02-10"),
        (2, 99, "2024-01-01", None),
    ]

    def make_february_df(measure, rows):
        dated_rows = [
            (employee_id, f"2024-02-{day}", hours) for employee_id, day, hours in rows
        ]
        return frame(f"employee_id INT, work_date STRING, {measure} STRING", dated_rows)

    payments = [(1, "100.005", "0.004"), (2, "50", None), (3, "10", "12.5")]
    sources = {
        "employees": frame("employee_id INT", [(1,), (2,), (3,), (3,)]),
        "jobs": frame("job_id INT", [(10,), (20,)]),
        "job_history": frame(
            "employee_id INT, job_id INT, start_date STRING, end_date STRING",
            job_history,
        ),
        "attendance": make_february_df("hours_worked", [*attendance, (9, 10, "2")]),
        "leave_records": make_february_df("leave_hours", leave_records),
        "payroll_transactions": frame(
            "payroll_id INT, gross_pay STRING, tax_amount STRING", payments
        ),
    }
    assert_rows(
        fact_employee_work(Sources(spark, sources)),
        [
            (date(2024, 2, 1), digest(1), digest(20), 8, 0),
            (date(2024, 2, 10), digest(1), digest(20), Decimal("7.51"), 2),
            (date(2024, 2, 11), digest(1), digest(10), 6, 0),
            (date(2024, 2, 10), digest(2), None, None, 0),
            (date(2024, 2, 10), digest(3), None, 8, 0),
            (date(2024, 2, 10), None, None, 2, 3),
        ],
    )
    net_pay_df = fact_payroll(Sources(spark, sources)).select("payroll_id", "net_pay")
    assert_rows(net_pay_df, [(1, Decimal("100.01")), (2, None), (3, Decimal("-2.50"))])

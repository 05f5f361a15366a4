from datetime import date

import pyarrow.parquet as pq

from starmart.plans.batch_load import load_sources, run_load, target_database
from starmart.plans.load_runs import extracts_config
from starmart.plans.model_load import STAR_MODEL, run_model_load
from starmart.plans.purge import purge_leavers
from starmart.storage import versions
from starmart.streaming.job import replay
from starmart.streaming.warehouse import EmployeeDimensionStream, WorkFactStream
from starmart.warehouse.dimensions import EMPLOYEE_SOURCES
from starmart.warehouse.erasure import ERASED_EMPLOYEES
from tests.comparison import data_files, local_path

CUTOFF = date(2024, 1, 1)


def test_erased_employees_are_removed_from_all_files_and_not_reloaded(
    spark, awkward_dir
):
    config = extracts_config(spark, awkward_dir)
    tables = run_load(spark, config).tables
    database = target_database(spark, config)
    sources = load_sources(spark, config)
    stream = EmployeeDimensionStream(database, sources)
    payroll_ids_before = {
        row.payroll_id for row in tables["fact_payroll"].read().collect()
    }

    result = purge_leavers(spark, config, CUTOFF)
    assert len(result.deleted) == 4
    assert all(result.deleted.values())
    assert result.folders_left == ()
    erased_keys = database.table(ERASED_EMPLOYEES).read().toArrow().to_pydict()
    erased_keys["payroll_id"] = payroll_ids_before - {
        row.payroll_id for row in tables["fact_payroll"].read().collect()
    }
    for path in local_path(database.root).rglob("*.parquet"):
        if ERASED_EMPLOYEES.name not in str(path):
            file_data = pq.ParquetFile(path).read().to_pydict()
            assert all(
                set(keys).isdisjoint(file_data.get(column, ()))
                for column, keys in erased_keys.items()
            )

    files_after_purge = data_files(*tables.values(), stream.details)
    replay(
        spark, stream, {name: sources[name] for name in EMPLOYEE_SOURCES}, deliveries=1
    )
    replay(
        spark,
        WorkFactStream(database, sources),
        {"attendance": sources["attendance"]},
        deliveries=1,
    )
    run_model_load(spark, config, STAR_MODEL)
    assert not any(purge_leavers(spark, config, CUTOFF).deleted.values())
    assert data_files(*tables.values(), stream.details) == files_after_purge


def test_directories_from_previous_process_are_reported_but_not_deleted(
    spark, awkward_dir, monkeypatch
):
    config = extracts_config(spark, awkward_dir, sources=["employees"])
    dimension = run_load(spark, config).tables["dim_employee"]
    files_before = data_files(dimension)
    monkeypatch.setattr(versions, "_made_by_this_process", set())
    remaining_dirs = purge_leavers(spark, config, CUTOFF).folders_left
    assert remaining_dirs
    assert {
        path
        for directory in remaining_dirs
        for path in local_path(directory).rglob("*.parquet")
    } == files_before - data_files(dimension)

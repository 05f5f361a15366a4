import json
from datetime import date

import pytest

from starmart.cli import main
from starmart.config import STANDARD_CONFIG
from starmart.jobs import discover_jobs
from starmart.plans.data_model import SHEET_COLUMNS
from starmart.plans.load_runs_sql import TARGETS
from starmart.sources.extracts import read_extract
from starmart.sources.schemas import SOURCE_NAMES
from starmart.storage.scratch import unique_name
from tests.comparison import assert_matches_sql


def test_loads_streams_models_and_compaction_share_one_warehouse(
    spark, small_dir, tmp_path
):
    target_db = unique_name("test")
    sheet_path = tmp_path / "sheet.csv"
    overrides_path = tmp_path / "site.json"
    sheet_path.write_text(
        ",".join(SHEET_COLUMNS) + "\njob_ids,job_id,BIGINT,jobs,job_id,,Y"
    )
    overrides = {
        "source_database": unique_name("test"),
        "target_database": target_db,
        "data_model_csv_path": str(sheet_path),
    }
    overrides_path.write_text(json.dumps(overrides))
    for feed in SOURCE_NAMES:
        redelivered_df = read_extract(spark, small_dir, feed).filter(
            "month(recorded_at) <= 3"
        )
        redelivered_df.write.parquet(str(tmp_path / "landing" / feed))

    def run_cli(*arguments):
        common_args = [
            "--config",
            STANDARD_CONFIG,
            "--config",
            overrides_path,
            "--extracts",
            small_dir,
        ]
        main(
            [
                str(argument)
                for argument in (
                    *arguments,
                    *common_args,
                    "--target-root",
                    tmp_path / "warehouse",
                )
            ]
        )

    run_cli("load")
    for name in ("work_fact", "dim_employee", "payroll_fact"):
        run_cli(
            "stream",
            name,
            "--landing",
            tmp_path / "landing",
            "--checkpoint",
            tmp_path / name,
            "--max-files",
            1,
        )
    for name in ("dim_employee", "fact_payroll"):
        assert_matches_sql(spark.table(f"{target_db}.{name}"), TARGETS[name], small_dir)
    run_cli("compact", "fact_employee_work")
    run_cli("purge", "--left-before", "1900-01-01")
    run_cli("model")
    run_cli("load")
    for name, sql in {**TARGETS, "job_ids": "SELECT DISTINCT job_id FROM jobs"}.items():
        assert_matches_sql(spark.table(f"{target_db}.{name}"), sql, small_dir)


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_jobs())


def test_run_command_passes_settings_to_job(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "out")
    main(
        [
            "run",
            "headcount_by_job_month",
            small_dir,
            "--set",
            "run_date=2020-01-01",
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).agg({"month_end": "max"}).first()[0] == date(
        2019, 12, 31
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "arguments",
    [["load"], ["run", "nothing", "."], ["run", "leave_spells", ".", "--set", "a=1"]],
)
def test_invalid_arguments_exit_with_error_message(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert capsys.readouterr().err.startswith("starmart: ")

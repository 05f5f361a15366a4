import json
from datetime import date
from decimal import Decimal

import pytest

from starmart.config import ConfigurationError
from starmart.plans.data_model import (
    SHEET_COLUMNS,
    ColumnModel,
    TableModel,
    validate_model,
    read_mapping_sheet,
)
from starmart.plans.load_runs import extracts_config
from starmart.plans.load_runs_sql import TARGETS
from starmart.plans.model_load import STAR_MODEL, load_model, run_model_load
from starmart.sources.source_set import Sources
from starmart.warehouse.records_sql import CURRENT_EMPLOYEES
from tests.comparison import assert_matches_sql, assert_rows

KEY_COLUMN_ROW = "t,id,BIGINT,notes,ID,,Y"


@pytest.fixture
def sources(spark, frame):
    rows = [
        (1, "old", "0", 1),
        (1, " 2.345 ", "2.5", 2),
        (None, "2024-2-3 x", "999.9", 1),
    ]
    return Sources(
        spark,
        {
            "notes": frame(
                "id INT, text STRING, amount DECIMAL(4,1), recorded_at INT", rows
            )
        },
    )


@pytest.fixture
def sheet(spark, tmp_path):
    def parse_sheet(*lines):
        (tmp_path / "sheet.csv").write_text(
            "\n".join([",".join(SHEET_COLUMNS).upper(), *lines])
        )
        return read_mapping_sheet(spark, str(tmp_path / "sheet.csv"))

    return parse_sheet


def make_lookup_model(name, dimension=None, **options):
    key_column = ColumnModel("id", "bigint", "notes", "id", lookup=dimension)
    return TableModel(name, "notes", ["id"], [key_column], **options)


def test_star_model_matches_batch_load(spark, awkward_dir):
    config = extracts_config(spark, awkward_dir)
    run_model_load(spark, config, STAR_MODEL)
    tables = run_model_load(spark, config, STAR_MODEL)
    assert set(tables) == set(TARGETS)
    for name, sql in TARGETS.items():
        assert_matches_sql(tables[name].read(), sql, awkward_dir)


def test_model_supports_scd_lookup_on_custom_history_table(spark, medium_dir, tmp_path):
    history_spec = {
        "source": "cost_centre_history",
        "key": "unit_id",
        "on": "department_id",
        "value": "cost_centre",
    }
    history_spec |= {"start": "valid_from", "end": "valid_to"}
    cost_centre_spec = {
        "data_type": "string",
        "column": "hire_date",
        "rules": ["SCD_LOOKUP", "TRIM"],
        "history": history_spec,
    }
    columns = {"employee_id": {"data_type": "bigint"}, "first_centre": cost_centre_spec}
    model = {
        "hires": {"source": "employees", "keys": ["employee_id"], "columns": columns}
    }
    (tmp_path / "model.json").write_text(json.dumps(model))
    config = extracts_config(
        spark, medium_dir, sources=["employees", "cost_centre_history"]
    )
    hires_df = run_model_load(spark, config, str(tmp_path / "model.json"))[
        "hires"
    ].read()
    expected_sql = f"""SELECT employee_id, (
        SELECT trim(cost_centre, ' ') FROM cost_centre_history
        WHERE unit_id = department_id AND valid_from <= hire_date AND coalesce(valid_to >= hire_date, true)
        ORDER BY valid_from DESC, valid_to DESC NULLS FIRST, cost_centre DESC NULLS LAST LIMIT 1
    ) AS first_centre FROM {CURRENT_EMPLOYEES}"""
    assert_matches_sql(hires_df, expected_sql, medium_dir)
    assert not hires_df.dropna().isEmpty()


def test_invalid_casts_return_null(database, sources, sheet):
    model = sheet(
        KEY_COLUMN_ROW,
        't,as number,"Decimal(5, 2)",notes,Text,,N',
        "t,as.day,date,notes,text,,N",
        "t,whole,BIGINT,notes,amount,,N",
        't,narrow,"DECIMAL(2,1)",notes,amount,,N',
        "t,day_as_number,BIGINT,notes,text,date_cast,N",
    )
    assert_rows(
        load_model(database, model, sources)["t"].read(),
        [
            (1, Decimal("2.35"), None, 3, Decimal("2.5"), None),
            (None, None, date(2024, 2, 3), 1000, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("lines", "reason"),
    [
        (["t,id,BIGINT,nowhere,id,,Y"], "unknown source"),
        (["t,id,BIGINT,,id,,Y"], "unknown source"),
        ([KEY_COLUMN_ROW, "t,c,STRING,notes,colour,,N"], "unknown column"),
        (
            [KEY_COLUMN_ROW, "t,c,BIGINT,notes,text,SCD_LOOKUP,N"],
            "unknown column notes.employee_id",
        ),
        ([KEY_COLUMN_ROW, "t,c,STRING,notes,text,REVERSE,N"], "unknown rule"),
        ([KEY_COLUMN_ROW, "t,c,BLOB,notes,text,,N"], "unknown type"),
        ([KEY_COLUMN_ROW, 't,c,"DECIMAL(2,3)",notes,text,,N'], "unknown type"),
        ([KEY_COLUMN_ROW, "t,c,STRING,jobs,job_title,,N"], "several sources"),
        ([KEY_COLUMN_ROW, "t,c,STRING,notes,text,,Y"], "exactly one key"),
        (["t,c,STRING,notes,text,,N"], "exactly one key"),
        ([KEY_COLUMN_ROW, "t,ID,STRING,notes,text,,N"], "repeated"),
        (["../t,id,BIGINT,notes,id,,Y"], "table name"),
    ],
)
def test_invalid_targets_are_skipped_and_logged(sources, sheet, caplog, lines, reason):
    validated_model = validate_model(
        sheet(*lines, "sound,id,BIGINT,notes,id,,Y"), sources
    )
    assert [table.name for wave in validated_model.waves for table in wave] == ["sound"]
    assert reason in next(iter(validated_model.skipped.values()))
    assert reason in caplog.text


def test_targets_are_ordered_by_lookup_dependencies(sources):
    model = [
        make_lookup_model("a", "b"),
        make_lookup_model("b", "c"),
        make_lookup_model("c"),
        make_lookup_model("d", "e"),
        make_lookup_model("e", "gone"),
    ]
    validated_model = validate_model(model, sources)
    assert [[table.name for table in wave] for wave in validated_model.waves] == [
        ["c"],
        ["b"],
        ["a"],
    ]
    assert set(validated_model.skipped) == {"d", "e"}
    with pytest.raises(ConfigurationError, match="look each other up"):
        validate_model(
            [make_lookup_model("a", "b"), make_lookup_model("b", "a")], sources
        )


@pytest.mark.parametrize(
    ("load", "rows"), [("upsert", 2), ("append_new", 2), ("append", 3), ("replace", 1)]
)
def test_load_modes(spark, database, sources, load, rows):
    model = [make_lookup_model("t", load=load)]
    load_model(database, model, sources)
    tables = load_model(
        database,
        model,
        Sources(spark, {"notes": sources["notes"].filter("id IS NULL")}),
    )
    assert tables["t"].read().count() == rows

from decimal import Decimal

import pytest

from starmart.plans.data_model import validate_model
from starmart.plans.load_runs import extracts_config
from starmart.plans.load_runs_sql import TARGETS
from starmart.plans.model_load import build_target, load_model, run_model_load
from starmart.plans.model_tables import MODEL_TABLES, read_model_tables
from starmart.plans.model_tables_sql import ASSIGNMENT_LOG_SQL, PAY_COSTING_SQL
from starmart.sources.extracts import read_sources
from starmart.sources.schemas import SOURCE_NAMES
from starmart.sources.source_set import Sources
from tests.comparison import assert_matches_sql, assert_rows, physical_plan

TABLES = [*SOURCE_NAMES, *MODEL_TABLES, "cost_centre_history"]
VALID_TARGETS = {
    **TARGETS,
    "assignment_log": ASSIGNMENT_LOG_SQL,
    "fact_pay_costing": PAY_COSTING_SQL,
}
LABEL_LOOKUP = {
    "lookup_kind": "JOIN",
    "lookup_table": "labels",
    "match_columns": "id",
    "lookup_column": "label",
}


@pytest.fixture
def described(spark, frame):
    """Return a factory that builds two small sources and their model tables.

    The model defines a single target ``t`` with the key ``id`` and the given columns.
    """

    def build_sources(*columns: dict) -> Sources:
        fields = MODEL_TABLES["model_columns"]
        defaults = {
            "target_table": "t",
            "data_type": "STRING",
            "input_columns": "id",
            "is_stored": "Y",
        }
        column_specs = [
            {
                **defaults,
                "column_no": position,
                "target_column": f"c{position}",
                **column,
            }
            for position, column in enumerate(
                [{"target_column": "id", "data_type": "bigint"}, *columns], 1
            )
        ]
        rows = [tuple(map(spec.get, fields)) for spec in reversed(column_specs * 2)]
        targets_schema = ", ".join(
            f"{name} STRING" for name in MODEL_TABLES["model_targets"]
        )
        tables = {
            "model_targets": frame(
                targets_schema, [("t", "notes", "id", "GREATEST", "UPSERT")]
            ),
            "model_columns": frame(
                ", ".join(
                    f"{name} {'INT' if name == 'column_no' else 'STRING'}"
                    for name in fields
                ),
                rows,
            ),
            "notes": frame(
                "id INT, a BIGINT, b STRING",
                [(1, 5, "4"), (1, 3, ".5"), (2, 9, "-1"), (None, 1, "x")],
            ),
            "labels": frame(
                "id STRING, label STRING, recorded_at INT",
                [(1, "z", 1), (1, "2", 2), (2, "b", 1)],
            ),
        }
        return Sources(spark, tables)

    return build_sources


def test_model_tables_load_star_schema_and_two_extra_targets(spark, medium_dir, caplog):
    tables = run_model_load(
        spark, extracts_config(spark, medium_dir, sources=TABLES), model_tables=True
    )
    assert set(tables) == set(VALID_TARGETS)
    for name, sql in VALID_TARGETS.items():
        assert_matches_sql(tables[name].read(), sql, medium_dir)
    for stale_target in ("dim_grade", "fact_grade_spell", "dim_team", "dim_team_lead"):
        assert f"skipping target {stale_target}:" in caplog.text


@pytest.mark.usefixtures("no_broadcasts")
def test_reload_without_broadcasts_appends_only_to_assignment_log(
    spark, database, small_dir
):
    sources = read_sources(spark, small_dir, TABLES)
    model = read_model_tables(sources)
    load_model(database, model, sources, skip_cycles=True)
    tables = load_model(database, model, sources, skip_cycles=True)
    duplicated_log_sql = f"({ASSIGNMENT_LOG_SQL}) UNION ALL ({ASSIGNMENT_LOG_SQL})"
    for name, sql in {**VALID_TARGETS, "assignment_log": duplicated_log_sql}.items():
        assert_matches_sql(tables[name].read(), sql, small_dir)


def test_columns_from_same_lookup_row_share_one_join(spark, small_dir):
    sources = read_sources(spark, small_dir, TABLES)
    employee_target = next(
        target for target in read_model_tables(sources) if target.name == "dim_employee"
    )
    assert (
        physical_plan(build_target(employee_target, sources, {}), "simple").count(
            "Join"
        )
        == 2
    )


def test_lookups_chain_through_intermediate_columns(database, described):
    sources = described(
        LABEL_LOOKUP,
        {**LABEL_LOOKUP, "lookup_kind": "current", "is_stored": "N"},
        {
            **LABEL_LOOKUP,
            "input_columns": "c3",
            "rule_name": "upper",
            "default_value": "none",
        },
    )
    stored_df = load_model(database, read_model_tables(sources), sources)["t"].read()
    assert_rows(stored_df, [(1, "z", "B"), (2, "b", "none"), (None, None, "none")])


def test_deduplication_ranks_rows_by_computed_value(database, described):
    difference_column = {
        "input_columns": "a,b",
        "rule_name": "SUBTRACT",
        "data_type": "DECIMAL(2,1)",
    }
    sources = described(
        difference_column, {"input_columns": "a", "data_type": "BIGINT"}, LABEL_LOOKUP
    )
    stored_df = load_model(database, read_model_tables(sources), sources)["t"].read()
    assert_rows(
        stored_df,
        [(1, Decimal("2.5"), 3, "z"), (2, None, 9, "b"), (None, None, 1, None)],
    )


@pytest.mark.parametrize(
    ("column", "reason"),
    [
        ({**LABEL_LOOKUP, "lookup_kind": None}, "unknown kind of lookup"),
        ({**LABEL_LOOKUP, "lookup_table": None}, "unknown source"),
        ({**LABEL_LOOKUP, "lookup_column": None}, "unknown column"),
        ({**LABEL_LOOKUP, "match_columns": "id,label"}, "don't pair"),
        ({**LABEL_LOOKUP, "lookup_kind": "SCD_LOOKUP"}, "don't pair"),
        ({**LABEL_LOOKUP, "lookup_table": "t"}, "look each other up"),
        ({**LABEL_LOOKUP, "rule_name": "SUBTRACT"}, "unknown rule"),
        ({"rule_name": "SUBTRACT"}, "number of inputs"),
        ({"input_columns": "c2"}, "unknown column"),
    ],
)
def test_target_with_invalid_column_is_skipped(described, column, reason):
    sources = described(column)
    assert (
        reason
        in validate_model(
            read_model_tables(sources), sources, skip_cycles=True
        ).skipped["t"]
    )

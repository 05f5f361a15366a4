"""Read a data model from the ``model_targets`` and ``model_columns`` tables stored alongside the sources."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Row

from starmart.plans.data_model import (
    TEXT_RULES,
    ColumnModel,
    FetchModel,
    TableModel,
    collect_model_entries,
)
from starmart.sources.source_set import Sources

MODEL_TABLES = {
    "model_targets": (
        "target_table",
        "source_table",
        "key_columns",
        "keep_rule",
        "load_mode",
    ),
    "model_columns": (
        "target_table",
        "column_no",
        "target_column",
        "data_type",
        "input_columns",
        "lookup_kind",
        "lookup_table",
        "match_columns",
        "lookup_column",
        "rule_name",
        "default_value",
        "is_stored",
    ),
}


def read_model_tables(sources: Sources) -> list[TableModel]:
    """Parse targets from the model tables. Duplicate rows are ignored; missing values are left to model validation."""
    target_entries, column_entries = (
        collect_model_entries(sources.required(name), name, fields)
        for name, fields in MODEL_TABLES.items()
    )
    target_names = {target.target_table for target in target_entries}
    columns_by_target = defaultdict(list)
    for entry in sorted(column_entries, key=lambda entry: entry.column_no or 0):
        columns_by_target[entry.target_table].append(_parse_column(entry, target_names))
    return [
        _target(target, columns_by_target[target.target_table])
        for target in target_entries
    ]


def _target(entry: Row, columns: list[ColumnModel]) -> TableModel:
    """Parse a target entry. The model tables define no partitioning, so partition by key to avoid full rewrites."""
    keys = _names(entry.key_columns)
    load_mode = (entry.load_mode or "").lower()
    key_by_type = {
        column.data_type: column.name
        for column in reversed(columns)
        if column.name in keys
    }
    target = TableModel(
        name=entry.target_table or "",
        source=entry.source_table,
        keys=keys,
        columns=columns,
        keep=(entry.keep_rule or "").lower(),
        load="append_new" if load_mode == "insert" else load_mode,
        partition_by_month=key_by_type.get("date"),
        partition_by_id_block=(
            None if "date" in key_by_type else key_by_type.get("bigint")
        ),
    )
    return replace(
        target, columns=[_map_if_simple(target, column) for column in columns]
    )


def _map_if_simple(target: TableModel, column: ColumnModel) -> ColumnModel:
    """Map a column directly if it only cleans one source column, so rows can be deduplicated before any join."""
    is_simple = (
        not column.fetch
        and column.data_type != "int"
        and set(column.rules) <= TEXT_RULES.keys()
    )
    if is_simple and len(column.inputs) == len(target.source_inputs(column)) == 1:
        return replace(column, source=target.source, column=column.inputs[0], inputs=())
    return column


def _parse_column(entry: Row, target_names: Collection[str]) -> ColumnModel:
    lookup_args = (
        (entry.lookup_kind or "").upper(),
        entry.lookup_table,
        _names(entry.match_columns),
        entry.lookup_column,
    )
    return ColumnModel(
        name=entry.target_column or "",
        data_type=(entry.data_type or "").lower(),
        inputs=_names(entry.input_columns),
        fetch=(
            FetchModel(*lookup_args, from_target=entry.lookup_table in target_names)
            if any(lookup_args)
            else None
        ),
        rules=[entry.rule_name.upper()] if entry.rule_name is not None else [],
        default=entry.default_value,
        stored=entry.is_stored == "Y",
    )


def _names(names_csv: str | None) -> list[str]:
    return names_csv.split(",") if names_csv else []

"""Declarative models of target tables, and their validation against the sources.

A model comes from a *mapping sheet*, a CSV file with one row per target column that analysts maintain by
hand, from a *model file*, which can also declare joins, lookups, defaults and load modes, or from the
tables that :mod:`starmart.plans.model_tables` reads.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import initcap, lower, trim, upper

from starmart.config import ConfigurationError, read_document
from starmart.functions.dates import parse_date
from starmart.functions.keys import hash_key
from starmart.sources.source_set import Sources, lower_case_columns
from starmart.sources.text_files import read_csv

log = logging.getLogger(__name__)

# Transformation rules for string values. The history lookup is the only rule that needs another table.
TEXT_RULES = {
    "TRIM": trim,
    "UPPER": upper,
    "LOWER": lower,
    "INITCAP": initcap,
    "DATE_CAST": parse_date,
    "SHA256": hash_key,
}
HISTORY_LOOKUP = "SCD_LOOKUP"
# Additional rules and fetch kinds for columns derived from inputs.
DATE_KEY, SUBTRACT = "DATE_KEY", "SUBTRACT"
FETCH_KINDS = ("JOIN", "CURRENT", HISTORY_LOOKUP)
DEDUP_RULES = ("current", "greatest")
LOAD_MODES = ("upsert", "append_new", "append", "replace")

SHEET_COLUMNS = (
    "target_table",
    "target_column",
    "data_type",
    "source_table",
    "source_column",
    "rule_name",
    "is_key",
)
MAX_SHEET_ROWS = 100_000

_TABLE_NAME = re.compile(r"\w+", re.ASCII)
_DECIMAL_TYPE = re.compile(r"decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)", re.ASCII)
_MAX_PRECISION = 38


@dataclass(frozen=True)
class HistoryModel:
    """SCD_LOOKUP settings: read ``value`` from the ``source`` row whose ``key`` equals the input row's ``on``.

    A history row is valid from ``start`` to ``end``, both inclusive. The ``end`` column is optional.
    """

    source: str
    key: str
    on: str
    value: str
    start: str
    end: str | None = None


DEFAULT_JOB_HISTORY = HistoryModel(
    "job_history", "employee_id", "employee_id", "job_id", "start_date", "end_date"
)


@dataclass(frozen=True)
class FetchModel:
    """A lookup of the column ``value`` in ``table``, joining a column's inputs to the ``match`` columns.

    If several rows match, JOIN takes the maximum value and CURRENT the latest row. For SCD_LOOKUP the inputs
    are a key and a date, and ``match`` names the history's key, start and optional end. Nulls never match.
    """

    kind: str
    table: str
    match: Sequence[str]
    value: str
    from_target: bool = False


@dataclass(frozen=True)
class ColumnModel:
    """A target column: a source column transformed by ``rules``, or a SQL ``expression`` over earlier columns.

    A source column can be cast to string, bigint, date or decimal, and an expression to any Spark type. With a
    ``lookup``, the value is kept only if it is a key of that stored target. ``lookup_by`` instead matches the source
    value against the named target column, which is cheaper for hash keys. ``default`` replaces nulls.

    A column can also be derived from ``inputs``, which resolve to earlier columns first and then to source columns.
    Its rules apply to the result of ``fetch`` if set, otherwise to the inputs. A column that isn't ``stored`` is an
    intermediate value for later columns.
    """

    name: str
    data_type: str
    source: str | None = None
    column: str | None = None
    rules: Sequence[str] = ()
    expression: str | None = None
    lookup: str | None = None
    default: str | int | None = None
    lookup_by: str | None = None
    history: HistoryModel = DEFAULT_JOB_HISTORY
    inputs: Sequence[str] = ()
    fetch: FetchModel | None = None
    stored: bool = True

    @property
    def is_derived(self) -> bool:
        return bool(self.expression or self.inputs)

    @property
    def reads_history(self) -> bool:
        return HISTORY_LOOKUP in self.rules


@dataclass(frozen=True)
class JoinModel:
    """An additional source, deduplicated by the join keys ``on`` and then left-joined. The source may be missing."""

    source: str
    on: Sequence[str]
    keep: str = "current"


@dataclass(frozen=True)
class TableModel:
    """A target table, deduplicated by key to the latest source row ('current') or maximum mapped row ('greatest')."""

    name: str
    source: str | None
    keys: Sequence[str]
    columns: Sequence[ColumnModel]
    joins: Sequence[JoinModel] = ()
    keep: str = "current"
    load: str = "upsert"
    partition_by: str | None = None
    partition_by_month: str | None = None
    partition_by_id_block: str | None = None
    cluster_by: str | None = None

    @property
    def depends_on(self) -> set[str]:
        return {
            column.lookup for column in self.columns if column.lookup
        } | self._fetched(from_target=True)

    @property
    def reads(self) -> set[str]:
        histories = (column.history for column in self.columns if column.reads_history)
        return {model.source for model in (self, *self.joins, *histories)} - {
            None
        } | self._fetched(False)

    @property
    def stored_columns(self) -> list[ColumnModel]:
        return [column for column in self.columns if column.stored]

    def columns_from(self, source: str) -> list[ColumnModel]:
        return [
            column
            for column in self.columns
            if column.source == source and not column.is_derived
        ]

    def source_inputs(self, column: ColumnModel) -> list[str]:
        """Return the column's inputs that must come from the source because no earlier column provides them."""
        preceding_names = {
            other.name for other in self.columns[: self.columns.index(column)]
        }
        return [name for name in column.inputs if name not in preceding_names]

    def _fetched(self, from_target: bool) -> set[str]:
        fetches = (column.fetch for column in self.columns if column.fetch)
        return {
            fetch.table
            for fetch in fetches
            if fetch.table and fetch.from_target == from_target
        }


@dataclass(frozen=True)
class ValidatedModel:
    """Valid targets in dependency-ordered waves, and skip reasons for the rest. A wave can load in parallel."""

    waves: list[list[TableModel]] = field(default_factory=list)
    skipped: dict[str, str] = field(default_factory=dict)


def collect_model_entries(
    df: DataFrame, label: str, required_columns: Sequence[str]
) -> list[Row]:
    """Return the distinct rows of a model sheet or table. They define plans, so all are collected to the driver."""
    if missing := [name for name in required_columns if name not in df.columns]:
        raise ConfigurationError(f"{label} lacks the column {', '.join(missing)}")
    entries = df.take(MAX_SHEET_ROWS + 1)
    if len(entries) > MAX_SHEET_ROWS:
        raise ConfigurationError(
            f"{label} has over {MAX_SHEET_ROWS} rows, too many for a model"
        )
    return list(dict.fromkeys(entries))


def read_mapping_sheet(spark: SparkSession, path: str) -> list[TableModel]:
    """Read a mapping sheet into single-source table models."""
    sheet_df = lower_case_columns(read_csv(spark, path), path)
    entries_by_table = defaultdict(list)
    for entry in collect_model_entries(
        sheet_df, f"mapping sheet {path}", SHEET_COLUMNS
    ):
        entries_by_table[entry.target_table or ""].append(entry)
    return [
        _parse_sheet_table(name, entries)
        for name, entries in sorted(entries_by_table.items())
    ]


def _parse_sheet_table(name: str, entries: list[Row]) -> TableModel:
    columns = [
        ColumnModel(
            name=entry.target_column or "",
            data_type=(entry.data_type or "").lower(),
            source=entry.source_table,
            column=(entry.source_column or "").lower(),
            rules=[entry.rule_name.upper()] if entry.rule_name is not None else [],
        )
        for entry in entries
    ]
    keys = [entry.target_column for entry in entries if entry.is_key == "Y"]
    return TableModel(
        name, entries[0].source_table, keys if len(keys) == 1 else [], columns
    )


def read_model_file(spark: SparkSession, path: str) -> list[TableModel]:
    """Read table models from a TOML, JSON or YAML file. See ``conf/hr_star.toml`` for the format."""
    tables = []
    for name, entry in read_document(spark, path).items():
        try:
            columns = [
                _parse_file_column(column, entry["source"], spec)
                for column, spec in entry["columns"].items()
            ]
            joins = [JoinModel(**join) for join in entry.get("joins", ())]
            tables.append(
                TableModel(
                    **{**entry, "name": name, "columns": columns, "joins": joins}
                )
            )
        except (KeyError, TypeError) as error:
            raise ConfigurationError(
                f"{path}: table {name} is described wrongly: {error}"
            ) from error
    return tables


def _parse_file_column(name: str, source: str, spec: Mapping) -> ColumnModel:
    history = (
        HistoryModel(**spec["history"]) if "history" in spec else DEFAULT_JOB_HISTORY
    )
    fetch = FetchModel(**spec["fetch"]) if "fetch" in spec else None
    defaults = {"name": name, "source": source, "column": name}
    return ColumnModel(**{**defaults, **spec, "history": history, "fetch": fetch})


def validate_model(
    tables: Iterable[TableModel], sources: Sources, skip_cycles: bool = False
) -> ValidatedModel:
    """Sort targets topologically by their lookup dependencies, skipping and logging invalid ones.

    A later definition of a table overrides an earlier one. Circular dependencies raise an error, unless
    ``skip_cycles`` is set, which skips the targets in the cycle and their dependents.
    """
    by_name = {table.name: table for table in tables}
    sorter = TopologicalSorter(
        {name: table.depends_on & set(by_name) for name, table in by_name.items()}
    )
    try:
        sorter.prepare()
    except CycleError as error:
        if not skip_cycles:
            raise ConfigurationError(
                f"targets look each other up: {' -> '.join(error.args[1])}"
            ) from error

    result, valid_tables = ValidatedModel(), {}
    while ready := sorted(sorter.get_ready()):
        for name in ready:
            if reason := next(
                _table_errors(by_name[name], sources, valid_tables), None
            ):
                result.skipped[name] = reason
            else:
                valid_tables[name] = by_name[name]
        result.waves.append(
            [valid_tables[name] for name in ready if name in valid_tables]
        )
        sorter.done(*ready)
    for name in sorted(by_name.keys() - valid_tables.keys()):
        reason = result.skipped.setdefault(
            name, "it needs targets that look each other up"
        )
        log.warning("skipping target %s: %s", name, reason)
    return result


def _table_errors(
    table: TableModel, sources: Sources, valid_tables: Mapping[str, TableModel]
) -> Iterator[str]:
    """Yield validation errors for a target. Each check assumes that the earlier ones passed."""
    names = [column.name.lower() for column in table.columns]
    if not _TABLE_NAME.fullmatch(table.name) or table.name.lower() in map(
        str.lower, valid_tables
    ):
        yield "its name isn't a usable table name"
    if not all(names) or len(set(names)) < len(names):
        yield "its column names are empty or repeated"
    if table.source not in sources:
        yield f"unknown source {table.source}"
    if not table.keys or not set(table.keys) <= {
        column.name for column in table.stored_columns
    }:
        yield "it needs exactly one key"
    if table.load not in LOAD_MODES:
        yield f"unknown load mode {table.load}"
    if table.partition_by_month not in (None, *table.keys):
        yield "it can be partitioned only by a key column"
    if not {table.partition_by, table.partition_by_id_block} <= {
        None,
        *(c.name for c in table.stored_columns),
    }:
        yield "it is partitioned by a column that it doesn't have"
    for model in (table, *table.joins):
        if model.keep not in DEDUP_RULES:
            yield f"unknown rule {model.keep} for which row to keep"
    for join in table.joins:
        for source in (table.source, join.source):
            yield from _unknown_column_errors(sources, source, join.on)
    for column in table.columns:
        yield from _column_errors(table, column, sources, valid_tables)


def _column_errors(
    table: TableModel,
    column: ColumnModel,
    sources: Sources,
    valid_tables: Mapping[str, TableModel],
) -> Iterator[str]:
    if column.lookup and (
        column.lookup not in valid_tables or len(valid_tables[column.lookup].keys) > 1
    ):
        yield f"{column.lookup} isn't a loaded target with a single key column"
    if column.lookup_by and (
        column.is_derived or column.reads_history or not column.lookup
    ):
        yield "lookup_by needs a lookup, and a value that comes straight from a source column"
    if column.lookup_by and column.lookup_by not in (
        other.name for other in valid_tables[column.lookup].columns
    ):
        yield f"unknown column {column.lookup}.{column.lookup_by}"
    if column.inputs or column.fetch:
        yield from _input_errors(table, column, sources, valid_tables)
    if column.is_derived:
        return
    if not _is_mappable_type(column.data_type):
        yield f"unknown type {column.data_type!r}"
    if column.source not in (table.source, *(join.source for join in table.joins)):
        yield "it reads several sources without a join"
    yield from _unknown_column_errors(sources, column.source, [column.column])
    for index, rule in enumerate(column.rules):
        if rule == HISTORY_LOOKUP and index == 0:
            history = column.history
            yield from _unknown_column_errors(sources, column.source, [history.on])
            yield from _unknown_column_errors(
                sources, history.source, [history.key, history.value, history.start]
            )
        elif rule not in TEXT_RULES:
            yield f"unknown rule {rule}"


def _input_errors(
    table: TableModel,
    column: ColumnModel,
    sources: Sources,
    valid_tables: Mapping[str, TableModel],
) -> Iterator[str]:
    if column.expression or not column.inputs:
        yield f"{column.name} needs inputs and no expression"
    if not _is_mappable_type(column.data_type) and column.data_type.lower() != "int":
        yield f"unknown type {column.data_type!r}"
    yield from _unknown_column_errors(
        sources, table.source, table.source_inputs(column)
    )
    is_subtraction = list(column.rules) == [SUBTRACT] and not column.fetch
    if not is_subtraction:
        yield from (
            f"unknown rule {rule}"
            for rule in column.rules
            if rule not in (*TEXT_RULES, DATE_KEY)
        )
    if column.fetch:
        yield from _fetch_errors(
            column.fetch, len(column.inputs), sources, valid_tables
        )
    elif len(column.inputs) != (2 if is_subtraction else 1):
        yield f"{column.name} has the wrong number of inputs"


def _fetch_errors(
    fetch: FetchModel,
    num_inputs: int,
    sources: Sources,
    valid_tables: Mapping[str, TableModel],
) -> Iterator[str]:
    if fetch.kind not in FETCH_KINDS:
        yield f"unknown kind of lookup {fetch.kind!r}"
    allowed_counts = (
        [(2, 2), (2, 3)] if fetch.kind == HISTORY_LOOKUP else [(num_inputs, num_inputs)]
    )
    if (num_inputs, len(fetch.match)) not in allowed_counts:
        yield f"its inputs don't pair with the columns of {fetch.table}"
    required_columns = [*fetch.match, fetch.value]
    if not fetch.from_target:
        yield from _unknown_column_errors(sources, fetch.table, required_columns)
    elif fetch.table not in valid_tables:
        yield f"{fetch.table} isn't a loaded target"
    else:
        target_columns = [
            column.name for column in valid_tables[fetch.table].stored_columns
        ]
        yield from (
            f"unknown column {fetch.table}.{name}"
            for name in required_columns
            if name not in target_columns
        )


def _is_mappable_type(data_type: str) -> bool:
    if decimal_match := _DECIMAL_TYPE.fullmatch(data_type.lower()):
        precision, scale = map(int, decimal_match.groups())
        return max(1, scale) <= precision <= _MAX_PRECISION
    return data_type.lower() in ("string", "bigint", "date")


def _unknown_column_errors(
    sources: Sources, source: str, columns: Iterable[str]
) -> Iterator[str]:
    try:
        source_columns = sources.optional(source).columns
    except KeyError:
        yield f"unknown source {source}"
    else:
        yield from (
            f"unknown column {source}.{column}"
            for column in columns
            if column not in source_columns
        )

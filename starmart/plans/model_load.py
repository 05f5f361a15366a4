"""Build and load the target tables of a data model without table-specific code."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import cached_property, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from starmart.concurrency import run_concurrently
from starmart.config import CONF_FOLDER, ConfigurationError, LoadConfig
from starmart.functions.columns import quoted
from starmart.functions.keys import hash_key, pending_key, with_hashed_keys
from starmart.operators.asof import LookupPlan, join_timelines, build_timeline
from starmart.operators.dedup import RECORDED_AT, deduplicate_by_max
from starmart.operators.joins import fits_broadcast, salted_join
from starmart.operators.salting import NO_SALT, Salting
from starmart.operators.sizing import spread, estimate_task_count, with_write_tasks
from starmart.plans.batch_load import load_sources, target_database
from starmart.plans.data_model import (
    HISTORY_LOOKUP,
    ColumnModel,
    JoinModel,
    TableModel,
    validate_model,
    read_mapping_sheet,
    read_model_file,
)
from starmart.plans.load_runs import compute_control_totals
from starmart.plans.model_fetch import spells, with_fetched_columns
from starmart.plans.model_tables import MODEL_TABLES, read_model_tables
from starmart.plans.model_values import (
    compute_column,
    convert,
    apply_default,
    apply_rules,
)
from starmart.session import session_settings
from starmart.sources.extracts import read_extract, read_sources
from starmart.sources.source_set import Sources, empty_table, union_tables
from starmart.sources.text_files import write_csv
from starmart.storage.loads import append_new, upsert
from starmart.storage.scratch import new_folder
from starmart.storage.spec import Partitioning, TableSpec
from starmart.storage.table import Database, Table
from starmart.warehouse.erasure import exclude_erased_from_sources
from starmart.warehouse.records import distinct_ids, nullify_unknown_keys

log = logging.getLogger(__name__)

STAR_MODEL = str(CONF_FOLDER / "hr_star.toml")

_LOAD_FUNCTIONS = {
    "upsert": partial(upsert, unique=True),
    "append_new": partial(append_new, unique=True),
    "append": Table.append,
    "replace": Table.replace,
}
_VERSION_COLUMN = "_source_version"


def load_model(
    database: Database,
    model: Iterable[TableModel],
    sources: Sources,
    skip_cycles: bool = False,
) -> dict[str, Table]:
    """Validate a model, then build and write its valid targets. Independent targets load concurrently."""
    stored: dict[str, Table] = {}
    sources = exclude_erased_from_sources(database, sources)

    def load_target(target: TableModel) -> tuple[str, Table]:
        table = database.table(_table_spec(target))
        rows_written = _LOAD_FUNCTIONS[target.load](
            table, _build_target_for_write(target, sources, stored)
        )
        log.info("target %s: wrote %d rows", table.name, rows_written)
        return target.name, table

    for wave in validate_model(model, sources, skip_cycles).waves:
        stored.update(run_concurrently(database.spark, load_target, wave))
    return stored


def run_model_load(
    spark: SparkSession,
    config: LoadConfig,
    model_file: str | None = None,
    model_tables: bool = False,
) -> dict[str, Table]:
    """Load the configured database from any combination of its mapping sheet, the model tables and a model file.

    If several define the same target, the last in that order takes precedence. The model tables are shared, so
    a lookup cycle between stale targets does not block the remaining targets.
    """
    if not (config.data_model_csv_path or model_file or model_tables):
        raise ConfigurationError(
            "name a model file, ask for the model tables, or set data_model_csv_path"
        )
    model = (
        read_mapping_sheet(spark, config.data_model_csv_path)
        if config.data_model_csv_path
        else []
    )
    model += (
        read_model_tables(load_sources(spark, config, list(MODEL_TABLES)))
        if model_tables
        else []
    )
    model += read_model_file(spark, model_file) if model_file else []
    with session_settings(spark, config.spark_settings):
        sources = load_sources(spark, config, _source_names(model))
        return load_model(
            target_database(spark, config), model, sources, skip_cycles=model_tables
        )


def _source_names(model: Iterable[TableModel]) -> list[str]:
    """Return the model's source table names, skipping invalid identifiers that a hand-edited sheet may contain."""
    return sorted(
        {name for target in model for name in target.reads if name.isidentifier()}
    )


def build_target(
    target: TableModel, sources: Sources, stored: Mapping[str, Table]
) -> DataFrame:
    """Build a validated target with one row per key: map, join, look up, derive, apply defaults and deduplicate.

    Rows guaranteed to share a target key are deduplicated before any join. Lookups use the raw source
    values, and key columns are hashed last.
    """
    return with_hashed_keys(_build_target_for_write(target, sources, stored))


def _build_target_for_write(
    target: TableModel, sources: Sources, stored: Mapping[str, Table]
) -> DataFrame:
    has_derived = any(column.is_derived for column in target.columns)
    deferred_keys = (
        []
        if has_derived
        else [
            c.name
            for c in target.columns
            if c.name in target.keys and _is_deferrable_hash(c)
        ]
    )
    target = replace(
        target,
        columns=[
            replace(c, rules=()) if c.name in deferred_keys else c
            for c in target.columns
        ],
    )

    unhashed_cols = (
        []
        if has_derived
        else [
            c.name
            for c in target.columns_from(target.source)
            if _is_hash_from_history(c)
        ]
    )
    main_source = _SourceRows(target, target, sources, stored, unhashed_cols)
    df = main_source.mapped()
    for join in target.joins:
        join_keys = [_source_alias(name) for name in join.on]
        join_source = _SourceRows(target, join, sources, stored)
        right_df = join_source.looked_up(join_source.mapped()).select(
            *join_keys, *_ordered_column_names(join_source.columns, join.keep)
        )
        right_df = _deduplicate(right_df, join_keys, join.keep).drop(_VERSION_COLUMN)
        df = salted_join(df, right_df, join_keys, "left", main_source.salting(join.on))
    df = main_source.looked_up(df)

    for column in target.columns:
        if column.expression:
            df = df.withColumn(
                column.name, expr(column.expression).try_cast(column.data_type)
            )
        if column.inputs and column.name not in df.columns:
            df = main_source.with_computed(df, column)
        if column.lookup and not _needs_lookup(column):
            df = _nullify_unmatched_keys(df, column, stored)
        df = df.withColumn(column.name, apply_default(col(quoted(column.name)), column))
    df = df.select(_ordered_column_names(target.stored_columns, target.keep))
    if main_source.has_distinct_keys:
        # The generator blocks predicate pushdown, so both branches reuse the same scans and shuffles.
        keys_not_null = reduce(
            and_, (col(quoted(key)).isNotNull() for key in target.keys)
        )
        flagged_df = df.withColumn("_is_keyed", explode(array(keys_not_null)))
        keyed_df, null_key_df = (
            flagged_df.filter(predicate).drop("_is_keyed")
            for predicate in ("_is_keyed", "NOT _is_keyed")
        )
        deduped_df = keyed_df.unionByName(
            _deduplicate_target(null_key_df, target, unhashed_cols)
        )
    else:
        deduped_df = _deduplicate_target(df, target, unhashed_cols)
    pending_keys = {
        name: pending_key(quoted(name), name)
        for name in (*deferred_keys, *unhashed_cols)
    }
    deduped_df = deduped_df.select(
        *(
            pending_keys.get(name, quoted(name))
            for name in deduped_df.columns
            if name != _VERSION_COLUMN
        )
    )
    return (
        with_write_tasks(deduped_df, main_source.tasks)
        if pending_keys and _table_spec(target).partitioning
        else deduped_df
    )


def _deduplicate_target(
    df: DataFrame, target: TableModel, unhashed_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by the target's key. ``unhashed_cols`` are ranked by their hash but keep their raw values."""
    temp_names = {
        name: f"_unhashed_{position}" for position, name in enumerate(unhashed_cols)
    }
    for name, temp_name in temp_names.items():
        df = df.withColumns(
            {temp_name: col(quoted(name)), name: hash_key(quoted(name))}
        )
    df = _deduplicate(df, target.keys, target.keep)
    for name, temp_name in temp_names.items():
        df = df.withColumn(name, col(temp_name)).drop(temp_name)
    return df


class _SourceRows:
    """Builder for the columns that a target reads from its main source or from a joined source.

    ``unhashed_cols`` come from a history lookup and must be hashed by the caller.
    """

    def __init__(
        self,
        target: TableModel,
        part: TableModel | JoinModel,
        sources: Sources,
        stored: Mapping[str, Table],
        unhashed_cols: Sequence[str] = (),
    ) -> None:
        self._unhashed = unhashed_cols
        self.columns = target.columns_from(part.source)
        self._source = sources.optional(part.source)
        self._keep = part.keep
        self._types = dict(self._source.dtypes)
        self._target = target
        self._sources = sources
        self._stored = stored
        lookup_cols = [column for column in self.columns if _needs_lookup(column)]
        # Source columns used as join and lookup keys.
        self._carried = dict.fromkeys(
            [
                name
                for join in (target.joins if part is target else [part])
                for name in join.on
            ]
            + [column.history.on for column in lookup_cols if column.reads_history]
            + [column.column for column in lookup_cols]
        )
        computed_cols = [
            column for column in target.columns if column.inputs and part is target
        ]
        self._carried |= dict.fromkeys(
            name for column in computed_cols for name in target.source_inputs(column)
        )
        # Deduplicating early on these columns is safe if duplicates produce the same key and derived values.
        required_names = {
            *target.keys,
            *(name for column in computed_cols for name in column.inputs),
        }
        dedup_cols = dict.fromkeys(
            c.column
            for c in self.columns
            if c.name in required_names or c.lookup or not c.stored
        )
        has_expressions = any(column.expression for column in target.columns)
        self._is_reduced = (
            part is target
            and dedup_cols.keys() <= self._carried.keys()
            and not has_expressions
        )
        if any(column.fetch for column in computed_cols) and not has_expressions:
            self._carried = self._carried | dedup_cols
            self._is_reduced = True

    @property
    def has_distinct_keys(self) -> bool:
        """Whether keys without nulls are already unique, because the key preserves every deduplication column."""
        preserved_cols = {
            c.column
            for c in self.columns
            if c.name in self._target.keys
            and _preserves_distinctness(c, self._types[c.column])
        }
        return (
            self._is_reduced
            and bool(preserved_cols)
            and self._carried.keys() <= preserved_cols
        )

    @cached_property
    def tasks(self) -> int | None:
        return estimate_task_count(self._source)

    def mapped(self) -> DataFrame:
        """Select the directly mapped columns, the inputs of the others, and the version if deduplication needs it."""
        select_exprs = [
            col(quoted(name)).alias(_source_alias(name)) for name in self._carried
        ]
        if self._keep == "current":
            order_cols = sorted(
                self._source.columns, key=lambda name: name != RECORDED_AT
            )
            select_exprs.append(struct(*map(quoted, order_cols)).alias(_VERSION_COLUMN))
        for column in self.columns:
            if not _needs_lookup(column):
                value = apply_rules(
                    col(quoted(column.column)), self._types[column.column], column
                )
                select_exprs.append(
                    (value if column.lookup else apply_default(value, column)).alias(
                        column.name
                    )
                )
        df = self._source.select(*select_exprs)
        return (
            _deduplicate(df, list(map(_source_alias, self._carried)), self._keep)
            if self._is_reduced
            else df
        )

    def looked_up(self, df: DataFrame) -> DataFrame:
        """Add the history and dimension lookup columns. Lookups on the same source column share a shuffle."""
        for column in self.columns:
            if column.reads_history:
                df = self._with_history(df, column)
        for column in self.columns:
            if column.lookup_by:
                df = self._with_member(df, column)
        return df

    def with_computed(self, df: DataFrame, column: ColumnModel) -> DataFrame:
        """Add a column computed from its inputs. Columns fetched from the same lookup row share a single join."""
        inputs, fetch = self._inputs(column), column.fetch
        if not fetch:
            typed_inputs = [
                (col(quoted(name)), dict(df.dtypes)[name]) for name in inputs
            ]
            return df.withColumn(column.name, compute_column(typed_inputs, column))
        fetch_cols = [
            other
            for other in self._target.columns
            if other.fetch
            and replace(other.fetch, value=fetch.value) == fetch
            and self._inputs(other) == inputs
        ]
        lookup_df = (
            self._stored[fetch.table].read()
            if fetch.from_target
            else self._sources.optional(fetch.table)
        )
        is_source_key = column.inputs[0] in self._target.source_inputs(column)
        return with_fetched_columns(
            df,
            inputs,
            lookup_df,
            fetch_cols,
            self.salting(column.inputs[:1]) if is_source_key else None,
        )

    def _inputs(self, column: ColumnModel) -> list[str]:
        return [
            _source_alias(name) if name in self._target.source_inputs(column) else name
            for name in column.inputs
        ]

    def salting(self, join_keys: Sequence[str]) -> Salting:
        """Choose the salting for a join. Rows deduplicated by ``join_keys`` and at most one date have no hot keys."""
        other_types = [
            self._types[name] for name in self._carried if name not in join_keys
        ]
        is_bounded = self._is_reduced and other_types in ([], ["date"])
        return NO_SALT if is_bounded else Salting.measure(self._source, join_keys[0])

    def _with_history(self, df: DataFrame, column: ColumnModel) -> DataFrame:
        """Add a column by as-of join. Rules and the foreign key check run on the timeline, as it is much smaller."""
        history = column.history
        key = _source_alias(column.history.on)
        source_df = self._sources.optional(history.source)
        types = dict(source_df.dtypes)
        value = col(quoted(history.value)).alias("_value")
        history_df = spells(
            source_df,
            col(quoted(history.key)).alias(key),
            history.start,
            history.end,
            [value],
        )
        timeline_df = build_timeline(history_df, key, "_start", "_end", ["_value"])
        timeline_df = timeline_df.withColumn(
            "_result", apply_rules(col("_value"), types[history.value], column)
        )
        if column.lookup:
            timeline_df = _nullify_unmatched_keys(
                timeline_df, replace(column, name="_result"), self._stored
            )
        result = col("_result")
        output_value = (
            when(result.isNotNull(), col("_value"))
            if column.name in self._unhashed
            else result
        )
        timeline_df = timeline_df.withColumn("_value", output_value).drop("_result")
        plan = LookupPlan.measure(key, [history_df])
        if plan.method != "broadcast":
            plan = replace(plan, salting=self.salting([history.on]), tasks=self.tasks)
        asof_date = convert(
            col(quoted(_source_alias(column.column))),
            self._types[column.column],
            "date",
        )
        joined_df = join_timelines(
            df.withColumn("_day", asof_date), [timeline_df], key, "_day", plan
        )
        return joined_df.withColumnRenamed("_value", column.name)

    def _with_member(self, df: DataFrame, column: ColumnModel) -> DataFrame:
        key = _source_alias(column.column)
        ids_df = (
            self._stored[column.lookup]
            .read()
            .select(col(quoted(column.lookup_by)).alias(key))
        )
        members_df = distinct_ids(ids_df, key, "_member")
        if fits_broadcast(ids_df):
            flagged_df = df.join(broadcast(members_df), key, "left")
        else:
            members_df = spread(members_df, self.tasks, key)
            flagged_df = salted_join(
                df,
                members_df.hint("shuffle_merge"),
                key,
                "left",
                self.salting([column.column]),
            )
        value = apply_rules(col(quoted(key)), self._types[column.column], column)
        return flagged_df.withColumn(column.name, when(col("_member"), value)).drop(
            "_member"
        )


def _needs_lookup(column: ColumnModel) -> bool:
    return column.reads_history or column.lookup_by is not None


def _is_deferrable_hash(column: ColumnModel) -> bool:
    """Return whether the column is a hash of a source column that can be deferred to the final step."""
    needs_hash_early = column.default is not None or (
        column.lookup and not column.lookup_by
    )
    return (
        list(column.rules) == ["SHA256"]
        and column.data_type.lower() == "string"
        and not needs_hash_early
    )


def _is_hash_from_history(column: ColumnModel) -> bool:
    """Return whether the column stores only the hash of a history lookup value."""
    is_simple = column.stored and column.default is None and column.lookup_by is None
    return (
        is_simple
        and list(column.rules) == [HISTORY_LOOKUP, "SHA256"]
        and column.data_type.lower() == "string"
    )


def _preserves_distinctness(column: ColumnModel, source_type: str) -> bool:
    """Return whether distinct source values stay distinct in the column, unless a lookup sets them to null."""
    lossless_types = (
        (source_type, "string") if source_type in ("int", "bigint") else (source_type,)
    )
    return (
        not column.rules
        and column.default is None
        and column.data_type.lower() in lossless_types
    )


def _nullify_unmatched_keys(
    df: DataFrame, column: ColumnModel, stored: Mapping[str, Table]
) -> DataFrame:
    """Set ``column`` to null where it has no matching key in its lookup target."""
    dimension = stored[column.lookup]
    return nullify_unknown_keys(
        df,
        dimension.read().select(col(quoted(dimension.keys[0])).alias(column.name)),
        column.name,
    )


def _deduplicate(df: DataFrame, keys: Sequence[str], keep: str) -> DataFrame:
    return deduplicate_by_max(df, keys, [_VERSION_COLUMN] if keep == "current" else [])


def _ordered_column_names(columns: Sequence[ColumnModel], keep: str) -> list[str]:
    return [
        *(quoted(column.name) for column in columns),
        *([_VERSION_COLUMN] if keep == "current" else []),
    ]


def _source_alias(column: str) -> str:
    """Return the alias that keeps a raw source column from colliding with the target's columns."""
    return f"_raw_{column}"


def _table_spec(target: TableModel) -> TableSpec:
    schema_ddl = ", ".join(
        f"{quoted(column.name)} {column.data_type}" for column in target.stored_columns
    )
    if target.partition_by:
        partitioning = Partitioning.by_column(target.partition_by)
    elif target.partition_by_id_block:
        partitioning = Partitioning.by_id_block(quoted(target.partition_by_id_block))
    else:
        partitioning = (
            Partitioning.by_month(quoted(target.partition_by_month))
            if target.partition_by_month
            else None
        )
    return TableSpec(
        target.name, schema_ddl, tuple(target.keys), partitioning, target.cluster_by
    )


def unpivot_tables(spark: SparkSession, tables: Mapping[str, Table]) -> DataFrame:
    """Unpivot the non-key columns of single-key tables to strings, so that different schemas can be unioned."""

    def unpivot_table(name: str, table: Table) -> DataFrame:
        key = table.keys[0]
        pairs = [
            struct(
                lit(column).alias("target_column"),
                col(quoted(column)).cast("string").alias("cell_text"),
            )
            for column in table.schema.names
            if column != key
        ]
        row_key = col(quoted(key)).cast("string").alias("row_key")
        return table.read().select(
            lit(name).alias("target_table"), row_key, inline(array(*pairs))
        )

    empty_df = empty_table(
        spark,
        "target_table STRING, row_key STRING, target_column STRING, cell_text STRING",
    )
    return union_tables(
        [
            empty_df,
            *(
                unpivot_table(name, table)
                for name, table in tables.items()
                if len(table.schema) > 1
            ),
        ]
    )


def read_exported_sheet(spark: SparkSession, data_dir: str) -> list[TableModel]:
    """Read the mapping sheet from an extract directory, round-tripping it through the CSV format analysts use."""
    path = new_folder(spark, "mapping_sheet")
    write_csv(read_extract(spark, data_dir, "data_model"), path)
    return read_mapping_sheet(spark, path)


def model_driven_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid target in the mapping sheet and return the stored values, unpivoted."""
    model = read_exported_sheet(spark, data_dir)
    tables = load_model(Database.scratch(spark), model, read_sources(spark, data_dir))
    return unpivot_tables(spark, tables)


def model_driven_warehouse(
    spark: SparkSession, data_dir: str, model_file: str = STAR_MODEL
) -> DataFrame:
    """Load the full star schema from the mapping sheet and a model file, and return its control totals."""
    model = [*read_exported_sheet(spark, data_dir), *read_model_file(spark, model_file)]
    return compute_control_totals(
        load_model(
            Database.scratch(spark),
            model,
            read_sources(spark, data_dir, _source_names(model)),
        )
    )

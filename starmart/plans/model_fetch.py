"""Lookup joins that fetch modelled columns from another table. Each input row gets at most one match."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from starmart.functions.columns import quoted
from starmart.operators.asof import (
    VALID_FROM,
    LookupPlan,
    join_timelines,
    build_timeline,
)
from starmart.operators.dedup import deduplicate_latest, deduplicate_by_max
from starmart.operators.joins import fits_broadcast, salted_join
from starmart.operators.salting import Salting
from starmart.plans.data_model import HISTORY_LOOKUP, ColumnModel
from starmart.plans.model_values import convert, apply_default, apply_rules
from starmart.storage.scratch import materialize


def with_fetched_columns(
    rows: DataFrame,
    inputs: Sequence[str],
    other: DataFrame,
    columns: Sequence[ColumnModel],
    salting: Salting | None,
) -> DataFrame:
    """Add ``columns`` from a single lookup against ``other``, joining on the columns named in ``inputs``.

    ``salting`` applies to the first input. If it is None and ``other`` is too large to broadcast, ``rows`` is
    materialized before measuring skew, so that its upstream joins run only once.
    """
    fetch_fn = (
        _fetch_from_history
        if columns[0].fetch.kind == HISTORY_LOOKUP
        else _fetch_by_join
    )
    return fetch_fn(rows, inputs, other, columns, salting)


def spells(
    history_df: DataFrame,
    key: Column,
    start: str,
    end: str | None,
    values: Sequence[Column],
) -> DataFrame:
    """Select a history table's key, values and validity dates: ``_start`` and, if the column exists, ``_end``."""
    dtypes = dict(history_df.dtypes)
    validity = {
        alias: name
        for alias, name in (("_start", start), ("_end", end))
        if name in dtypes
    }
    dates = (
        convert(col(quoted(name)), dtypes[name], "date").alias(alias)
        for alias, name in validity.items()
    )
    return history_df.select(key, *dates, *values)


def _fetch_by_join(
    rows: DataFrame,
    inputs: Sequence[str],
    other: DataFrame,
    columns: Sequence[ColumnModel],
    salting: Salting | None,
) -> DataFrame:
    fetch = columns[0].fetch
    join_keys = [f"_key_{index}" for index in range(len(inputs))]
    for key, input_name, match_name in zip(join_keys, inputs, fetch.match, strict=True):
        other = other.withColumn(
            key, _convert_column(other, match_name, dict(rows.dtypes)[input_name])
        )
        rows = rows.withColumn(key, col(quoted(input_name)))
    values = [
        _apply_fetch_rules(col(quoted(column.fetch.value)), other, column)
        for column in columns
    ]
    if fetch.kind == "CURRENT":
        lookup_df = deduplicate_latest(other, *join_keys).select(*join_keys, *values)
    else:
        lookup_df = deduplicate_by_max(other.select(*join_keys, *values), join_keys)
    if fits_broadcast(other.select(*join_keys, *values)):
        return rows.join(broadcast(lookup_df), join_keys, "left").drop(*join_keys)
    rows, salting = _ensure_salting(rows, join_keys[0], salting)
    return salted_join(
        rows, lookup_df.hint("shuffle_merge"), join_keys, "left", salting
    ).drop(*join_keys)


def _fetch_from_history(
    rows: DataFrame,
    inputs: Sequence[str],
    other: DataFrame,
    columns: Sequence[ColumnModel],
    salting: Salting | None,
) -> DataFrame:
    (input_key, date_column), (lookup_key, start, *end) = inputs, columns[0].fetch.match
    aliases = [f"_value_{index}" for index in range(len(columns))]
    values = [
        col(quoted(column.fetch.value)).alias(alias)
        for alias, column in zip(aliases, columns, strict=True)
    ]
    history_key = _convert_column(
        other, lookup_key, dict(rows.dtypes)[input_key]
    ).alias("_key")
    history_df = spells(other, history_key, start, end[0] if end else None, values)
    transformed = (
        _apply_fetch_rules(col(alias), other, column).alias(alias)
        for alias, column in zip(aliases, columns, strict=True)
    )
    timeline_df = build_timeline(history_df, "_key", "_start", "_end", aliases).select(
        "_key", VALID_FROM, *transformed
    )

    rows = rows.withColumns(
        {
            "_key": col(quoted(input_key)),
            "_day": _convert_column(rows, date_column, "date"),
        }
    )
    plan = LookupPlan.measure("_key", [history_df])
    if plan.method != "broadcast":
        rows, salting = _ensure_salting(rows, "_key", salting)
        plan = replace(plan, salting=salting)
    joined_df = join_timelines(rows, [timeline_df], "_key", "_day", plan).drop(
        "_key", "_day"
    )
    return joined_df.withColumnsRenamed(
        {alias: column.name for alias, column in zip(aliases, columns, strict=True)}
    )


def _convert_column(df: DataFrame, name: str, data_type: str) -> Column:
    return convert(col(quoted(name)), dict(df.dtypes)[name], data_type)


def _apply_fetch_rules(value: Column, other: DataFrame, column: ColumnModel) -> Column:
    """Apply the column's rules and default on the lookup side of the join, which has fewer rows."""
    return apply_default(
        apply_rules(value, dict(other.dtypes)[column.fetch.value], column), column
    ).alias(column.name)


def _ensure_salting(
    rows: DataFrame, key: str, salting: Salting | None
) -> tuple[DataFrame, Salting]:
    if salting is not None:
        return rows, salting
    rows = materialize(rows)
    return rows, Salting.measure(rows, key)

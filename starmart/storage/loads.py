"""Idempotent key-based loads into a stored table. Keys are compared with null-safe equality.

A load reads only the partitions that can contain the batch's keys, and detects changes before writing. New keys
are appended, and a partition is rewritten only if one of its rows is updated or deleted. Unless documented
otherwise, each function returns the number of rows written.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, collect_set, count, lit, when
from pyspark.sql.types import AtomicType

from starmart.functions.columns import quoted
from starmart.functions.keys import pending_keys
from starmart.operators.changes import CHANGE_KIND, changed_rows, unmatched_checksums
from starmart.operators.dedup import deduplicate_by_max
from starmart.operators.joins import null_safe_semi_join, null_safe_anti_join
from starmart.operators.sifting import checksums, prefilter_by_keys
from starmart.operators.sizing import estimate_task_count, with_write_tasks, write_tasks
from starmart.storage.scratch import Staged, stage
from starmart.storage.table import Table

Partitions = Collection[str] | None

# Table formats with native MERGE INTO support.
MERGING_PROVIDERS = ("delta", "iceberg")


@dataclass(frozen=True)
class _ChecksumComparison:
    """Checksums found in only one of two snapshots, and the joined candidate rows, including unchanged ones."""

    unmatched: DataFrame
    joined: DataFrame


def affected_partitions(table: Table, df: DataFrame) -> list[str] | None:
    """Return the partitions of ``table`` that ``df`` maps to. This scans ``df``, so it should be cheap to read."""
    return (
        df.agg(collect_set(table.partitioning.label)).first()[0]
        if table.partitioning
        else None
    )


@contextmanager
def located(
    table: Table, batch: DataFrame, partitions: Partitions = None
) -> Iterator[tuple[DataFrame, Partitions]]:
    """Yield the batch and the partitions that can contain its keys, staging it if needed to avoid recomputation."""
    if not table.partitioning or table.rows_can_move:
        yield batch, None
    elif partitions is not None:
        yield batch, partitions
    else:
        with stage(batch, partitions=collect_set(table.partitioning.label)) as staged:
            yield staged.rows, staged.metrics["partitions"]


def append_new(
    table: Table,
    batch: DataFrame,
    *,
    unique: bool = False,
    partitions: Partitions = None,
) -> int:
    """Append the rows whose key is not in the table yet. Existing rows are never updated.

    Pass ``unique=True`` to avoid a shuffle when the batch already has one row per key.
    """
    batch = _ensure_unique_keys(table, batch, unique)
    if table.is_empty():
        return table.append(batch)
    with located(table, batch, partitions) as (batch, partitions):
        if pending_keys(batch) and partitions is not None:
            rows_written, batch, partitions = _append_new_partitions(
                table, batch, partitions
            )
            return rows_written + _append_missing_keys(table, batch, partitions)
        batch = table.conform(batch)
        new_df = null_safe_anti_join(
            batch, _read_candidate_rows(table, batch, partitions), table.keys
        )
        if table.partitioning:
            return table.append(new_df)
        # For an unpartitioned table, Spark writes a file even if the DataFrame is empty.
        with stage(new_df, rows=count("*")) as staged:
            return staged.metrics["rows"] and table.append(staged.rows)


def upsert(table: Table, batch: DataFrame, *, unique: bool = False) -> int:
    """Upsert a batch (SCD Type 1): insert new keys and overwrite all columns of matched rows. Nothing is deleted.

    Pass ``unique=True`` to avoid a shuffle when the batch already has one row per key.
    """
    batch = _ensure_unique_keys(table, table.conform(batch), unique)
    if table.provider in MERGING_PROVIDERS:
        return _merge(table, batch)
    if table.is_empty():
        return table.replace(batch)
    with located(table, batch) as (batch, partitions):
        existing_df = _read_candidate_rows(table, batch, partitions)
        with _stage_changes(
            table, changed_rows(existing_df, batch, table.keys, deletes=False)
        ) as changes:
            return _apply_changes(table, changes)


def upsert_with_reducer(
    table: Table,
    batch: DataFrame,
    reducer: Callable[[DataFrame], DataFrame],
    *,
    reduced: bool = False,
    partitions: Partitions = None,
) -> int:
    """For each key in the batch, upsert the result of ``reducer`` (e.g. a max) over its existing and new rows.

    Pre-aggregate the batch if keys may be skewed. With an order-independent, idempotent reducer, batches may
    arrive late, twice or out of order. Pass ``reduced=True`` when ``reducer`` would leave the batch unchanged.
    """
    batch = table.conform(batch, keep_pending=reduced)
    rows_written = 0
    if table.is_empty():
        return table.replace(batch if reduced else reducer(batch))
    with located(table, batch, partitions) as (batch, partitions):
        if reduced and partitions is not None:
            rows_written, batch, partitions = _append_new_partitions(
                table, batch, partitions
            )
        batch = table.conform(batch)
        existing_df = null_safe_semi_join(
            _prefilter_if_large(table.read(partitions), batch, table.keys)[0],
            batch,
            table.keys,
        )
        reduced_df = table.conform(reducer(existing_df.unionByName(batch)))
        with _stage_changes(
            table, changed_rows(existing_df, reduced_df, table.keys, deletes=False)
        ) as changes:
            return rows_written + _apply_changes(table, changes)


def sync_table(
    table: Table,
    source_df: DataFrame,
    *,
    deletes: bool = True,
    replacing: DataFrame | None = None,
) -> Staged:
    """Sync the table, or its subset ``replacing``, to ``source_df``; return the changes with their ``change_kind``.

    ``source_df`` must have one row per key. With ``deletes=False``, keys missing from it are retained, which makes
    this an upsert that returns its changes.
    """
    before = table.read() if replacing is None else replacing
    with _stage_differences(table, before, source_df, deletes) as (changes, comparison):
        is_full_sync = deletes and replacing is None
        _apply_changes(table, changes, comparison if is_full_sync else None)
    return changes


def delete_matching(table: Table, delete_keys_df: DataFrame) -> int:
    """Delete the rows that match ``delete_keys_df`` on all of its columns, and return the number deleted."""
    candidates_df, unmatched_df = _prefilter_if_large(
        table.read(), delete_keys_df, delete_keys_df.columns
    )
    if unmatched_df is not None:
        return _delete_prefiltered(table, candidates_df, delete_keys_df)
    matched_df = candidates_df.join(delete_keys_df, delete_keys_df.columns, "left_semi")
    rows_deleted, partitions = matched_df.agg(
        count("*"), collect_set(_partition_label(table))
    ).first()
    if rows_deleted:
        table.replace(
            table.read(partitions).join(
                delete_keys_df, delete_keys_df.columns, "left_anti"
            ),
            partitions,
        )
    return rows_deleted


def can_upsert(table: Table) -> bool:
    return table.is_rewritable or table.provider in MERGING_PROVIDERS


def _delete_prefiltered(
    table: Table, candidates_df: DataFrame, delete_keys_df: DataFrame
) -> int:
    """Delete from a large table, using a single join to split the candidates into deleted and retained rows."""
    flagged_df = candidates_df.join(
        delete_keys_df.distinct().withColumn("_doomed", lit(True)),
        delete_keys_df.columns,
        "left",
    )
    is_retained = col("_doomed").isNull()
    # Stage only the partition label of a deleted row, so that a failure leaves no extra copy of its data.
    masked_df = flagged_df.select(
        when(~is_retained, _partition_label(table)).alias("_gone_from"),
        *(
            when(is_retained, col(quoted(name))).alias(name)
            for name in candidates_df.columns
        ),
    )
    with stage(
        masked_df, rows=count("_gone_from"), partitions=collect_set("_gone_from")
    ) as staged:
        if partitions := staged.metrics["partitions"]:
            retained_df = staged.rows.filter(
                col("_gone_from").isNull()
                & _partition_label(table).isin(list(partitions))
            )
            table.replace(
                retained_df,
                partitions,
                prefilter_by_keys(
                    table.read(partitions), delete_keys_df, delete_keys_df.columns
                )[1],
            )
        return staged.metrics["rows"]


def _append_new_partitions(
    table: Table, batch: DataFrame, partitions: Collection[str]
) -> tuple[int, DataFrame, set[str]]:
    """Append the rows that belong to new partitions; return their count, the remaining rows and their partitions."""
    existing_partitions = table.partitions().intersection(partitions)
    in_existing_partition = _partition_label(table).isin(list(existing_partitions))
    rows_written = (
        table.append(_resize_write_tasks(batch.filter(~in_existing_partition)))
        if set(partitions) - existing_partitions
        else 0
    )
    return (
        rows_written,
        table.conform(batch.filter(in_existing_partition)),
        existing_partitions,
    )


def _resize_write_tasks(subset_df: DataFrame) -> DataFrame:
    """Re-estimate the write task count for a subset of a batch. The full batch's count would produce small files."""
    return (
        with_write_tasks(subset_df, estimate_task_count(subset_df))
        if write_tasks(subset_df)
        else subset_df
    )


def _append_missing_keys(
    table: Table, batch: DataFrame, partitions: Collection[str]
) -> int:
    """Append the rows whose key is missing from their partition."""
    partitions = partitions and _partitions_with_key_mismatch(table, batch, partitions)
    if not partitions:
        return 0
    batch = batch.filter(_partition_label(table).isin(list(partitions)))
    return table.append(
        null_safe_anti_join(
            batch, _read_candidate_rows(table, batch, partitions), table.keys
        )
    )


def _partitions_with_key_mismatch(
    table: Table, batch: DataFrame, partitions: Collection[str]
) -> set[str]:
    """Return the partitions whose row count or key checksums differ from the batch's, without shuffling keys."""
    agg_exprs = [count("*"), *map(bit_xor, checksums(table.keys).values())]
    batch_stats, table_stats = (
        df.groupBy(_partition_label(table)).agg(*agg_exprs)
        for df in (batch, table.read(partitions))
    )
    return {row[0] for row in batch_stats.subtract(table_stats).collect()}


@contextmanager
def _stage_differences(
    table: Table, before: DataFrame, after: DataFrame, deletes: bool
) -> Iterator[tuple[Staged, _ChecksumComparison | None]]:
    """Stage the changes between two snapshots. In a large table, rows with matching checksums count as unchanged."""
    num_tasks = estimate_task_count(before)
    if not num_tasks or not all(
        isinstance(field.dataType, AtomicType) for field in table.schema
    ):
        yield _stage_changes(
            table, changed_rows(before, table.conform(after), table.keys, deletes)
        ), None
        return
    in_existing_partition = _partition_label(table).isin(
        list(table.partitions()) if table.partitioning else [""]
    )
    with ExitStack() as cleanup:
        with stage(table.conform(after, keep_pending=True)) as staged:
            after, inserted_df = (
                table.conform(staged.rows.filter(condition))
                for condition in (in_existing_partition, ~in_existing_partition)
            )
            unmatched_df = cleanup.enter_context(
                stage(unmatched_checksums(before, after, num_tasks))
            ).rows
            old_df, new_df = (
                _prefilter_by_checksums(df, unmatched_df)[0] for df in (before, after)
            )
            diff_df = changed_rows(
                old_df, new_df, table.keys, deletes, keep_equal=deletes
            )
            staged_diff = _stage_changes(
                table,
                diff_df.unionByName(
                    inserted_df.withColumn(CHANGE_KIND, lit("inserted"))
                ),
            )
        changes = replace(
            staged_diff, rows=staged_diff.rows.filter(col(CHANGE_KIND) != "unchanged")
        )
        yield changes, _ChecksumComparison(unmatched_df, staged_diff.rows)


def _prefilter_by_checksums(
    df: DataFrame, unmatched_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose checksums may be in ``unmatched_df`` and rows common to both snapshots."""
    checksum_cols = checksums(df.columns)
    candidates_df, unchanged_df = prefilter_by_keys(
        df.withColumns(checksum_cols), unmatched_df, list(checksum_cols)
    )
    return candidates_df.drop(*checksum_cols), unchanged_df.drop(*checksum_cols)


def _prefilter_if_large(
    existing_df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the candidates for a join with ``other_df`` and, if ``existing_df`` is large, the rows that can skip it."""
    return (
        prefilter_by_keys(existing_df, other_df, join_keys)
        if estimate_task_count(existing_df)
        else (existing_df, None)
    )


def _read_candidate_rows(
    table: Table, batch: DataFrame, partitions: Partitions
) -> DataFrame:
    """Read a superset of the existing rows that match the keys of a batch from :func:`located`.

    Outer and anti joins can't broadcast their left side, so a semi join avoids shuffling the table for a small batch.
    """
    return (
        table.read()
        if partitions is None
        else null_safe_semi_join(table.read(partitions), batch, table.keys)
    )


def _partition_label(table: Table) -> Column:
    """Return the partition label expression. An unpartitioned table is treated as a single partition."""
    return table.partitioning.label if table.partitioning else lit("")


def _stage_changes(table: Table, changes_df: DataFrame) -> Staged:
    is_insert = col(CHANGE_KIND) == "inserted"
    is_update_or_delete = col(CHANGE_KIND).isin("updated", "deleted")
    insert_partitions, rewrite_partitions = (
        collect_set(when(condition, _partition_label(table)))
        for condition in (is_insert, is_update_or_delete)
    )
    return stage(changes_df, growing=insert_partitions, altered=rewrite_partitions)


def _apply_changes(
    table: Table, changes: Staged, comparison: _ChecksumComparison | None = None
) -> int:
    """Apply staged changes, appending before rewriting so that a failure between the two loses no rows.

    A full-table ``comparison`` already identifies the rows to retain, which avoids a second join.
    """
    rewrite_partitions = set(changes.metrics["altered"])
    rows_written = 0
    if rewrite_partitions and table.rows_can_move:
        rewrite_partitions.update(
            affected_partitions(
                table, null_safe_semi_join(table.read(), changes.rows, table.keys)
            )
        )
    upserts_df = changes.rows.filter(col(CHANGE_KIND) != "deleted").drop(CHANGE_KIND)
    in_rewrite_partition = _partition_label(table).isin(list(rewrite_partitions))
    if set(changes.metrics["growing"]) - rewrite_partitions:
        rows_written += table.append(upserts_df.filter(~in_rewrite_partition))
    if rewrite_partitions and comparison:
        joined_df = comparison.joined.filter(
            (col(CHANGE_KIND) != "deleted") & in_rewrite_partition
        )
        rows_written += table.replace(
            joined_df,
            rewrite_partitions,
            _prefilter_by_checksums(
                table.read(rewrite_partitions), comparison.unmatched
            )[1],
        )
    elif rewrite_partitions:
        replacing = (
            changes.rows
            if table.rows_can_move
            else changes.rows.filter(in_rewrite_partition)
        )
        candidates_df, retained_df = _prefilter_if_large(
            table.read(rewrite_partitions), replacing, table.keys
        )
        unchanged_df = null_safe_anti_join(candidates_df, replacing, table.keys)
        rows_written += table.replace(
            unchanged_df.unionByName(upserts_df.filter(in_rewrite_partition)),
            rewrite_partitions,
            retained_df,
        )
    return rows_written


def _merge(table: Table, batch: DataFrame) -> int:
    merge_condition = " AND ".join(
        f"stored.{key} <=> batch.{key}" for key in map(quoted, table.keys)
    )
    with stage(batch, rows=count("*")) as staged:
        batch.sparkSession.sql(
            f"MERGE INTO {table.name} stored USING {{batch}} batch ON {merge_condition} "
            "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
            batch=staged.rows,
        )
        return staged.metrics["rows"]


def _ensure_unique_keys(table: Table, batch: DataFrame, unique: bool) -> DataFrame:
    if not table.keys:
        raise ValueError(f"table {table.name} has no key to load on")
    batch = table.conform(batch, keep_pending=unique)
    return batch if unique else deduplicate_by_max(batch, table.keys)

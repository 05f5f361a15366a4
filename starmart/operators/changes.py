"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from starmart.operators.joins import null_safe_join_condition
from starmart.operators.sifting import checksums
from starmart.operators.sizing import spread

CHANGE_KIND = "change_kind"


def unmatched_checksums(before: DataFrame, after: DataFrame, tasks: int) -> DataFrame:
    """Return the :func:`checksums` of rows found in only one snapshot, without shuffling the full rows."""
    checksum_cols = checksums(before.columns)
    old, new = (
        df.withColumns(checksum_cols).select(*checksum_cols, lit(sign).alias("_side"))
        for sign, df in ((-1, before), (1, after))
    )
    net_counts = (
        spread(old.union(new), tasks, *checksum_cols)
        .groupBy(*checksum_cols)
        .agg(F.sum("_side").alias("_balance"))
    )
    return net_counts.filter(col("_balance") != 0).drop("_balance")


def changed_rows(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    deletes: bool = True,
    keep_equal: bool = False,
) -> DataFrame:
    """Return the changed rows, with ``change_kind`` set to 'inserted', 'updated' or 'deleted'.

    Both snapshots must have one row per key. Key and value comparisons are null-safe. Deleted rows
    carry their old values and all others their new values. Pass ``deletes=False`` when ``after`` is an
    incremental batch rather than a full snapshot. ``keep_equal`` includes identical rows as 'unchanged'.
    """
    old, new = (
        df.select(*keys, struct(*before.columns).alias(f"_{alias}")).alias(alias)
        for alias, df in (("old", before), ("new", after))
    )
    old_row, new_row = col("_old"), col("_new")
    is_equal = new_row.eqNullSafe(old_row)
    change_kind = when(old_row.isNull(), "inserted").when(new_row.isNull(), "deleted")
    change_kind = change_kind.when(is_equal, "unchanged").otherwise("updated")
    return (
        new.join(
            old,
            null_safe_join_condition("new", "old", keys),
            "full" if deletes else "left",
        )
        .filter(lit(keep_equal) | ~is_equal)
        .select(
            coalesce(new_row, old_row).alias("_row"), change_kind.alias(CHANGE_KIND)
        )
        .select("_row.*", CHANGE_KIND)
    )

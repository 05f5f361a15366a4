"""Running totals and lag/lead values within groups, without processing a skewed group in a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from starmart.operators.joins import null_safe_join_condition
from starmart.operators.salting import Salting
from starmart.storage.scratch import materialize


@dataclass(frozen=True)
class SumBefore:
    """The sum of a column over a group's preceding rows, ignoring nulls; 0 if there are no values."""

    column: str

    def over(self, value_col: str, window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.column)

    def combine(self, local: Column, carry: Column) -> Column:
        return local + carry


@dataclass(frozen=True)
class LastBefore:
    """The last non-null value of a column among a group's preceding rows."""

    column: str

    def over(self, value_col: str, window: WindowSpec) -> Column:
        return last(value_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def of_slice(self, sort_key: Column) -> Column:
        return max_by(self.column, when(col(self.column).isNotNull(), sort_key))

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(local, carry)


@dataclass(frozen=True)
class NextValue:
    """The value of a column in a group's next row. The column must not contain nulls."""

    column: str

    def over(self, value_col: str, window: WindowSpec) -> Column:
        return lead(value_col).over(window)

    def of_slice(self, sort_key: Column) -> Column:
        return min_by(self.column, sort_key)

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(local, carry)


ScanSpecs = Mapping[str, SumBefore | LastBefore | NextValue]


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: ScanSpecs,
    salting: Salting | None = None,
) -> DataFrame:
    """Add a column for each entry in ``scans``. ``order_by`` must be unique within a group.

    Groups whose first key is hot are range-partitioned into slices; all others use a regular window.
    Hot keys are detected by sampling unless ``salting`` is given.
    """
    if salting is None:
        salting = Salting.measure(rows, keys[0])
    if not salting:
        return _scan_with_window(rows, keys, order_by, scans)
    is_hot = salting.width(keys[0]) > 1
    non_skewed = _scan_with_window(rows.filter(~is_hot), keys, order_by, scans)
    # Materialize the slices: they are read twice, and their sampled range boundaries could differ between reads.
    partitioned = rows.filter(is_hot).repartitionByRange(
        salting.default + sum(salting.hot.values()), *keys, *order_by
    )
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    return non_skewed.unionByName(
        _scan_in_slices(sliced, keys, order_by, scans).drop("_slice")
    )


def _scan_with_window(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], scans: ScanSpecs
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {name: scan.over(scan.column, window) for name, scan in scans.items()}
    )


def _scan_in_slices(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[str], scans: ScanSpecs
) -> DataFrame:
    """Scan each slice independently, then combine the results with a scan over the per-slice aggregates."""
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_df = (
        sliced.groupBy(*slice_keys)
        .agg(
            *(
                scan.of_slice(struct(*order_by)).alias(name)
                for name, scan in scans.items()
            )
        )
        .withColumns(
            {name: scan.over(name, slice_window) for name, scan in scans.items()}
        )
    )
    local_df = _scan_with_window(sliced, slice_keys, order_by, scans)
    combined_cols = (
        scan.combine(col(f"within.{name}"), col(f"carried.{name}"))
        .cast(local_df.schema[name].dataType)
        .alias(name)
        for name, scan in scans.items()
    )
    return (
        local_df.alias("within")
        .join(
            carry_df.alias("carried"),
            null_safe_join_condition("within", "carried", slice_keys),
        )
        .select(*(f"within.{name}" for name in sliced.columns), *combined_cols)
    )

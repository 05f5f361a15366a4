"""Pairwise comparison within groups of any size using bounded tiles, and connected component labelling."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starmart.llm.arrays import groups
from starmart.operators.components import connected_components
from starmart.operators.joins import join_small_right, salted_join
from starmart.operators.salting import Salting

TILE_KEYS = ("tile_row", "tile_column")
_GROUPS_PER_BATCH = 256


def with_group_totals(df: DataFrame, key: str, **aggregations: Column) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, the salted join spreads a skewed key across tasks."""
    totals = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return salted_join(df, totals, key, "inner", Salting.measure(df, key))


def tile_grid(
    df: DataFrame, key: str, probes_per_tile: int, targets_per_tile: int
) -> DataFrame:
    """Replicate rows into tiles so that each probe-target pair in a group appears in exactly one tile.

    ``df`` must have a ``member`` ID and an ``is_probe`` flag, which is false for targets. Each tile is identified
    by ``key`` and :data:`TILE_KEYS`. ``probes_per_tile`` and ``targets_per_tile`` are approximate upper bounds.
    """
    is_probe = col("is_probe")
    grid_sizes = df.groupBy(key).agg(
        ceil(count_if(is_probe) / probes_per_tile).alias("grid_rows"),
        ceil(count_if(~is_probe) / targets_per_tile).alias("grid_columns"),
    )
    joined = join_small_right(
        df, grid_sizes.filter("grid_rows > 0 AND grid_columns > 0"), key, "inner"
    )
    num_buckets = when(is_probe, col("grid_rows")).otherwise(col("grid_columns"))
    num_replicas = when(is_probe, col("grid_columns")).otherwise(col("grid_rows"))
    bucket = pmod(xxhash64("member"), num_buckets)
    return joined.withColumn(
        "other", explode(sequence(lit(0), num_replicas - 1))
    ).select(
        *df.columns,
        when(is_probe, bucket).otherwise(col("other")).alias("tile_row"),
        when(is_probe, col("other")).otherwise(bucket).alias("tile_column"),
    )


def probes_and_targets(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the probes and of the targets in a tile from :func:`tile_grid`."""
    is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_probe), np.flatnonzero(~is_probe)


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.RecordBatch], np.ndarray],
    columns: Sequence[str],
) -> DataFrame:
    """Apply ``compare`` to each tile. It must return an integer matrix whose columns match ``columns``.

    Most tiles have only a few rows, so they are streamed in sorted batches: ``applyInArrow`` would
    open a separate stream per tile.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(map(compare, groups(batches, keys)), _GROUPS_PER_BATCH):
            yield pa.record_batch(list(np.concatenate(results).T), names=list(columns))

    schema = ", ".join(f"{name} long" for name in columns)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(compare_partition, schema)
    )


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in a tile with the smallest node index in its connected component."""
    parents = np.arange(num_nodes)
    while (is_unmerged := parents[left] != parents[right]).any():
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents


def find_components(edges: DataFrame) -> DataFrame:
    """Return ``component`` and ``component_size`` for each ``member`` in the (``member``, ``other``) edge list."""
    return connected_components(edges, "member", "other").withColumnRenamed(
        "node", "member"
    )


def with_component_ids(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``least_id`` in each member's component."""
    min_ids = (
        members.join(components, "member")
        .groupBy("component")
        .agg(F.min("least_id").alias("component_id"))
    )
    labelled = salted_join(
        components,
        min_ids,
        "component",
        "inner",
        Salting.measure(components, "component"),
    )
    joined = members.join(labelled.select("member", "component_id"), "member", "left")
    return joined.withColumn("component_id", coalesce("component_id", "least_id"))

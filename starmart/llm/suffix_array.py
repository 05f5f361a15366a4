"""Build a suffix array and longest common prefix (LCP) array using only DataFrame operations.

Suffixes are sorted by prefix doubling. As in Larsson and Sadakane, "Faster Suffix Sorting" (2007), a
suffix's rank is the start index of its tie group, so a resolved rank never changes and each iteration
processes only the sequences that still have ties.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    rank,
    row_number,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from starmart.llm.workspace import Workspace
from starmart.operators.joins import salted_join
from starmart.operators.salting import Salting
from starmart.storage.scratch import Staged

# Larger tie groups are ranked from aggregated counts to avoid shuffling all their rows to one partition.
LARGEST_SORTED_GROUP = 2000

_SYMBOL = ["symbol_high", "symbol_low"]
_STATE = ["position", "last", "rank", "tied", "shared"]


def suffix_array(
    workspace: Workspace,
    symbols: DataFrame,
    largest_sorted_group: int = LARGEST_SORTED_GROUP,
) -> DataFrame:
    """Build a generalized suffix array over multiple sequences.

    ``symbols`` has one row per element: a 128-bit symbol split into ``symbol_high`` and ``symbol_low``, its
    ``sequence``, and a unique ``position`` that increments by 1 within the sequence. A symbol that occurs only
    once can't be part of a repeat, so it is dropped and ends the preceding *segment*. The remaining rows are
    returned with:

    - ``last``: the last position of the row's segment;
    - ``rank``: the zero-based index in the suffix array;
    - ``lcp``: the length of the common prefix with the suffix at the previous rank.
    """
    repeated, num_suffixes = _rank_by_symbol(workspace, symbols)
    resolved, prefix_len = [], 1
    state = _with_next_rank(
        workspace, repeated.withColumn("shared", lit(0)), prefix_len
    )
    while (max_group_size := state.metrics["largest_tie"] or 1) > 1:
        resolved.append(state.rows.filter("NOT has_ties"))
        unresolved = state.rows.filter("has_ties")
        group_size = col("tied")
        parts = [
            unresolved.filter(group_size == 1),
            _sort_ties(unresolved.filter(group_size.between(2, largest_sorted_group))),
        ]
        if max_group_size > largest_sorted_group:
            parts.append(
                _count_ties(
                    unresolved.filter(group_size > largest_sorted_group),
                    math.isqrt(num_suffixes),
                )
            )
        offset = zeroifnull("passed")
        refined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
        ).withColumns(
            {
                "rank": col("rank") + offset,
                "shared": when(offset > 0, prefix_len).otherwise(col("shared")),
            }
        )
        prefix_len *= 2
        state = _with_next_rank(workspace, refined, prefix_len)

    suffixes = reduce(DataFrame.union, resolved, state.rows).select(
        "position", "last", "rank", "shared"
    )
    suffixes = workspace.keep(suffixes)
    long_prefixes = _long_prefixes(
        workspace, suffixes, repeated.select("position", col("rank").alias("symbol"))
    )
    return (
        repeated.drop("last", "rank", "tied")
        .join(suffixes, "position")
        .join(long_prefixes, "position", "left")
        .withColumn("lcp", coalesce("lcp", "shared"))
        .drop("shared")
    )


def _rank_by_symbol(workspace: Workspace, symbols: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows whose symbol occurs more than once, ranked by symbol only, and their count."""
    counts = workspace.stage(
        symbols.groupBy(_SYMBOL).agg(count("*").alias("tied")).filter("tied > 1"),
        size=F.sum("tied"),
    )
    num_rows = counts.metrics["size"] or 0
    leading_bits = shiftright("symbol_high", 63 - num_rows.bit_length() // 2)
    ranks = _with_rank_offsets(
        counts.rows.withColumn("rank", lit(0)), _SYMBOL, leading_bits
    )
    ranks = ranks.select(*_SYMBOL, col("passed").alias("rank"), "tied")
    ranked = salted_join(
        symbols, ranks, _SYMBOL, "inner", Salting.measure(symbols, _SYMBOL[0])
    )

    segment_id = col("position") - row_number().over(
        Window.partitionBy("sequence").orderBy("position")
    )
    segment_end = F.max("position").over(Window.partitionBy("sequence", "stretch"))
    return (
        workspace.keep(
            ranked.withColumn("stretch", segment_id)
            .withColumn("last", segment_end)
            .drop("stretch", *_SYMBOL)
        ),
        num_rows,
    )


def _with_next_rank(
    workspace: Workspace, suffixes: DataFrame, prefix_len: int
) -> Staged:
    """Add the rank of the suffix ``prefix_len`` positions ahead, and stage the result.

    Each segment ends in a unique sentinel that sorts before every real symbol.
    """
    by_segment = Window.partitionBy("last")
    next_rank = coalesce(
        lead("rank", prefix_len).over(by_segment.orderBy("position")), -1 - col("last")
    )
    state = suffixes.select(
        *_STATE,
        next_rank.alias("following"),
        (F.max("tied").over(by_segment) > 1).alias("has_ties"),
    )
    return workspace.stage(state, largest_tie=F.max("tied"))


def _sort_ties(suffixes: DataFrame) -> DataFrame:
    """Add each suffix's rank offset within its tie group (``passed``) and update the group size (``tied``)."""
    offset = rank().over(Window.partitionBy("rank").orderBy("following")) - 1
    return suffixes.withColumns(
        {
            "passed": offset,
            "tied": count("*").over(Window.partitionBy("rank", "following")),
        }
    )


def _count_ties(suffixes: DataFrame, bucket_width: int) -> DataFrame:
    """Compute the same result as :func:`_sort_ties` from counts, for groups too large for a single task."""
    join_keys = ["following", "rank"]
    counts = suffixes.groupBy(join_keys).agg(count("*").alias("tied"))
    counts = _with_rank_offsets(
        counts, ["following"], expr(f"following div {bucket_width}")
    )
    return salted_join(
        suffixes.drop("tied"),
        counts,
        join_keys,
        "inner",
        Salting.measure(suffixes, "following"),
    )


def _with_rank_offsets(
    counts: DataFrame, sort_cols: list[str], bucket: Column
) -> DataFrame:
    """Add ``passed``, the exclusive prefix sum of ``tied`` within each rank.

    The sum is computed in two levels: within range buckets of the sort order, then across buckets.
    """
    bucketed = counts.withColumn("slice", bucket)
    totals = bucketed.groupBy("rank", "slice").agg(F.sum("tied").alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy("rank").orderBy("slice")
    ) - col("total")
    local_offset = F.sum("tied").over(
        Window.partitionBy("rank", "slice").orderBy(*sort_cols)
    ) - col("tied")
    joined = bucketed.join(
        totals.select("rank", "slice", bucket_offset.alias("passed")), ["rank", "slice"]
    )
    return joined.withColumn("passed", col("passed") + local_offset).drop("slice")


def _long_prefixes(
    workspace: Workspace, suffixes: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Compute ``lcp`` for each ``position`` where it is at least 2.

    The iteration that separated a suffix from its predecessor bounds the LCP between ``shared`` and twice that.
    When consecutive suffixes have consecutive predecessors, all pairs in the run share the same mismatch
    position, so only the last pair is compared. This takes O(n log n) symbol comparisons in total
    (Karkkainen, Manzini and Puglisi, 2009).
    """
    position = col("position")
    suffix_len = col("last") - position + 1
    predecessors = suffixes.select(
        (col("rank") + 1).alias("rank"),
        position.alias("other"),
        suffix_len.alias("other_room"),
    )
    pairs = suffixes.filter("shared > 1").join(predecessors, "rank")
    pairs = pairs.select(
        "position",
        "last",
        (col("other") - position).alias("shift"),
        (position + col("shared")).alias("agreed_to"),
        (position + least(2 * col("shared") - 1, suffix_len, "other_room")).alias(
            "limit"
        ),
    )
    run_window = Window.partitionBy("last", "shift").orderBy(position.desc())
    is_run_end = ~lag("position").over(run_window).eqNullSafe(position + 1)
    pairs = workspace.keep(pairs.withColumn("ends_run", is_run_end))

    candidate_positions = pairs.filter("ends_run AND agreed_to < limit").select(
        "position",
        "shift",
        explode(sequence("agreed_to", col("limit") - 1)).alias("here"),
    )
    mismatches = (
        candidate_positions.join(symbols.toDF("here", "symbol"), "here")
        .withColumn("there", col("here") + col("shift"))
        .join(symbols.toDF("there", "other_symbol"), "there")
        .filter("symbol != other_symbol")
        .groupBy("position")
        .agg(F.min("here").alias("mismatch"))
    )
    match_end = last(
        when(col("ends_run"), coalesce("mismatch", "limit")), ignorenulls=True
    ).over(run_window)
    return pairs.join(mismatches, "position", "left").select(
        "position", (match_end - position).alias("lcp")
    )

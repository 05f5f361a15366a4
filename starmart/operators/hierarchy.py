"""Parent-child hierarchies of any depth, which may contain cycles and missing parents.

Both operators use pointer jumping: after k iterations each node points to its ancestor 2^k levels up.
The state stays at one row per node, so the transitive closure is never materialized, and the number of
iterations is logarithmic in the longest chain. Each iteration is staged in the shared scratch directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    try_add,
    try_sum,
    when,
)

from starmart.operators.joins import salted_join
from starmart.operators.salting import measure_skew_if_large
from starmart.storage.scratch import Staged, stage


def resolve_roots(nodes: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Resolve each node's ancestor chain, returning ``line_state``, ``top_id`` and ``line_depth``.

    ``nodes`` must have one row per non-null key. A chain is 'rooted' if it ends at a node without a parent,
    'broken' if it ends at one whose parent isn't in ``nodes``, and 'loop' (null ``top_id``) if it enters a cycle.
    """
    is_resolved = ~col("climbing")
    return _run_pointer_jumping(nodes, key, parent_col, []).rows.select(
        col("node").alias(key),
        when(~is_resolved, "loop")
        .when(col("broken"), "broken")
        .otherwise("rooted")
        .alias("line_state"),
        when(is_resolved, col("ancestor")).alias("top_id"),
        when(is_resolved, col("steps")).cast("int").alias("line_depth"),
    )


def subtree_totals(
    nodes: DataFrame, key: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Roll up each measure m: ``own_m`` is the node's value and ``tree_m`` also includes its descendants.

    ``nodes`` must have one row per non-null key. Measures must be non-null, with types wide enough for
    their totals. Each node is counted once, so all members of a cycle share the same subtree.
    """
    final_state = _run_pointer_jumping(nodes, key, parent_col, measures)
    state = final_state.rows
    dtypes = dict(nodes.dtypes)
    in_cycle = col("climbing") & col("reached")
    cycle_totals = (
        state.filter("climbing")
        .groupBy("loop_id")
        .agg(*(F.sum(f"own_{m}").cast(dtypes[m]).alias(f"tree_{m}") for m in measures))
    )
    cycle_nodes = state.filter(in_cycle).drop(*(f"tree_{m}" for m in measures))
    salting = measure_skew_if_large(
        cycle_nodes, "loop_id", final_state.metrics["climbing"]
    )
    cycle_nodes = salted_join(cycle_nodes, cycle_totals, "loop_id", "inner", salting)
    total_cols = [f"{scope}_{m}" for m in measures for scope in ("own", "tree")]
    return (
        state.filter(~in_cycle)
        .unionByName(cycle_nodes)
        .select(col("node").alias(key), *total_cols)
    )


def _run_pointer_jumping(
    nodes: DataFrame, key: str, parent_col: str, measures: Sequence[str]
) -> Staged:
    """Run pointer jumping until every ancestor chain has terminated or is known to enter a cycle.

    The set of pointer targets can only shrink between iterations. Once its size is stable, it contains
    exactly the cycle members, and every unresolved node is in a cycle or descends from one.

    Each node tracks its current ``ancestor``, the distance to it (``steps``), whether it is unresolved
    (``climbing``), whether its chain ends at a missing parent (``broken``), and whether it was a pointer
    target in the last iteration (``reached``). To identify cycles it also tracks the minimum node visited
    (``least_passed``), and is ``unsettled`` while that differs from its ancestor's minimum.
    """
    own_cols = [col(m).alias(f"own_{m}") for m in measures]
    renamed = nodes.select(
        col(key).alias("node"), col(parent_col).alias("ancestor"), *own_cols
    )
    with stage(renamed, nodes=count("*")) as initial:
        state = stage(
            _init_pointers(initial.rows, initial.metrics["nodes"], measures),
            climbing=count_if("climbing"),
        )
    while state.metrics["climbing"]:
        with state as previous:
            state = stage(
                _jump_pointers(previous.rows, previous.metrics["climbing"], measures),
                climbing=count_if("climbing"),
                reached=count_if("reached"),
                unsettled=count_if(col("reached") & col("unsettled")),
            )
        if (
            state.metrics["reached"] == previous.metrics.get("reached")
            and not state.metrics["unsettled"]
        ):
            break
    return state


def _init_pointers(
    nodes: DataFrame, node_count: int, measures: Sequence[str]
) -> DataFrame:
    known_ids = nodes.select(col("node").alias("ancestor"), lit(True).alias("known"))
    joined = salted_join(
        nodes,
        known_ids,
        "ancestor",
        "left",
        measure_skew_if_large(nodes, "ancestor", node_count),
    )
    parent_exists = col("known").isNotNull()
    return joined.select(
        "node",
        when(parent_exists, col("ancestor")).otherwise(col("node")).alias("ancestor"),
        parent_exists.cast("bigint").alias("steps"),
        parent_exists.alias("climbing"),
        (~parent_exists & col("ancestor").isNotNull()).alias("broken"),
        col("node").alias("least_passed"),
        col("node").alias("loop_id"),
        lit(False).alias("unsettled"),
        lit(False).alias("reached"),
        *(
            col(f"own_{m}").alias(f"{scope}_{m}")
            for m in measures
            for scope in ("own", "tree")
        ),
    )


def _jump_pointers(
    state: DataFrame, unresolved_count: int, measures: Sequence[str]
) -> DataFrame:
    """Run one iteration: each unresolved node adds its totals to its ancestor and copies that ancestor's pointer.

    A cycle is identified by its minimum node ID, which every member has visited once the jump distance
    reaches the cycle length. Totals within a cycle count nodes repeatedly; they may overflow to null and
    are replaced afterwards.
    """
    unresolved = state.filter("climbing")
    pointers = state.select(
        col("node").alias("ancestor"),
        struct("ancestor", "steps", "climbing", "broken", "least_passed").alias("up"),
    )
    salting = measure_skew_if_large(unresolved, "ancestor", unresolved_count)
    advanced = salted_join(
        unresolved, pointers, "ancestor", "inner", salting
    ).withColumns(
        {
            "ancestor": col("up.ancestor"),
            "steps": col("steps") + col("up.steps"),
            "climbing": col("up.climbing"),
            "broken": col("up.broken"),
            "least_passed": least("least_passed", "up.least_passed"),
            "loop_id": col("up.least_passed"),
            "unsettled": col("least_passed") != col("up.least_passed"),
        }
    )
    descendant_totals = unresolved.groupBy(col("ancestor").alias("node")).agg(
        count("*").alias("climbers"),
        *(try_sum(f"tree_{m}").alias(f"below_{m}") for m in measures),
    )
    is_target = col("climbers").isNotNull()
    dtypes = dict(state.dtypes)
    totals = {
        f"tree_{m}": when(
            is_target, try_add(f"tree_{m}", f"below_{m}").try_cast(dtypes[f"tree_{m}"])
        ).otherwise(col(f"tree_{m}"))
        for m in measures
    }
    return (
        state.filter(~col("climbing"))
        .unionByName(advanced.drop("up"))
        .join(descendant_totals, "node", "left")
        .withColumns({"reached": is_target, **totals})
        .select(*state.columns)
    )

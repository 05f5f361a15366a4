"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of edges never grows, and long chains converge in a logarithmic number of iterations in practice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from starmart.operators.joins import salted_join
from starmart.operators.salting import measure_skew_if_large
from starmart.storage.scratch import Staged, stage


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``component`` and ``component_size`` for each ``node`` that has an edge to another node.

    A component is identified by its minimum node ID.
    """
    pairs = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    state = _stage_edges(
        pairs.filter(col("high") != col("low")).withColumn("moved", lit(True))
    )
    while state.metrics["moved"]:
        with state as previous:
            state = _stage_edges(
                _contract_edges(previous.rows.drop("moved"), previous.metrics["edges"])
            )

    members = state.rows.select(
        col("high").alias("node"), col("low").alias("component")
    )
    sizes = members.groupBy("component").agg((count("*") + 1).alias("component_size"))
    salting = measure_skew_if_large(members, "component", state.metrics["edges"])
    roots = sizes.select(col("component").alias("node"), "component", "component_size")
    return roots.unionByName(salted_join(members, sizes, "component", "inner", salting))


def _stage_edges(edges: DataFrame) -> Staged:
    distinct_edges = edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
    return stage(distinct_edges, edges=count("*"), moved=count_if("moved"))


def _contract_edges(edges: DataFrame, edge_count: int) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star repoints each edge to its low endpoint's minimum neighbour. Small-star then connects
    each node's lower neighbours to the smallest of them.
    """

    def with_min_neighbour(df: DataFrame, endpoint_col: str) -> DataFrame:
        min_neighbours = df.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("least")
        )
        salting = measure_skew_if_large(edges, endpoint_col, edge_count)
        return salted_join(
            df,
            min_neighbours.withColumnRenamed("node", endpoint_col),
            endpoint_col,
            "left",
            salting,
        )

    large_star_edges = with_min_neighbour(edges, "low").select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )
    is_rewired = col("low") != col("least")
    return with_min_neighbour(large_star_edges, "high").select(
        when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        (col("moved") | is_rewired).alias("moved"),
    )

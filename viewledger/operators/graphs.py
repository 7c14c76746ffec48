"""Graph traversal to arbitrary depth using a logarithmic number of joins.

Each iteration is materialized to scratch storage to truncate the query plan and let jobs survive executor loss.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.operators.joins import join_skewed
from viewledger.scratch import materialize
from viewledger.session import run_concurrently


def follow_links(edges_df: DataFrame, keys: Sequence[str], start: Column) -> DataFrame:
    """Traverse each group's linked list from its start node until it ends or revisits a node.

    ``edges_df`` has one row per group and ``node``, with a ``successor`` (null for terminal nodes) and a ``weight``.
    The ``start`` predicate must match at most one row per group. Returns the visited rows with a 1-based ``step``
    and ``weight_before``, the cumulative weight of the preceding steps.

    Uses pointer doubling: each iteration advances every visited node by one jump and then doubles the jump
    length, so a list of n nodes takes log2(n) iterations and is never collected into a single task.
    """
    node_keys = [*keys, "node"]
    edges_df = materialize(edges_df, "links")
    jumps_df = edges_df.where(F.col("successor").isNotNull()).select(
        *node_keys, "successor", F.col("weight").cast("bigint")
    )
    visited_df = edges_df.where(start).select(
        *node_keys, F.lit(1).alias("step"), F.lit(0).alias("weight_before")
    )
    stride = 1
    while True:
        next_dfs = [
            _extend_paths(visited_df, jumps_df, keys, stride),
            _double_jumps(jumps_df, keys),
        ]
        visited_df, jumps_df = run_concurrently(
            edges_df.sparkSession, lambda df: materialize(df, "walk"), next_dfs
        )
        stride *= 2
        if visited_df.where(F.col("step") == stride).isEmpty():
            return edges_df.join(visited_df, node_keys)


def _extend_paths(
    visited_df: DataFrame, jumps_df: DataFrame, keys: Sequence[str], stride: int
) -> DataFrame:
    """Add the nodes ``stride`` steps ahead of the visited nodes. In a cycle, keep each node's first visit."""
    reached_df = visited_df.join(jumps_df, [*keys, "node"]).select(
        *keys,
        F.col("successor").alias("node"),
        (F.col("step") + stride).alias("step"),
        (F.col("weight_before") + F.col("weight")).alias("weight_before"),
    )
    return (
        visited_df.unionByName(reached_df)
        .groupBy(*keys, "node")
        .agg(
            F.min("step").alias("step"),
            F.min_by("weight_before", "step").alias("weight_before"),
        )
    )


def _double_jumps(jumps_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    first_hop_df = jumps_df.withColumnsRenamed(
        {"successor": "_via", "weight": "_first_weight"}
    )
    second_hop_df = jumps_df.withColumnRenamed("node", "_via")
    weight = F.col("_first_weight") + F.col("weight")
    return join_skewed(
        first_hop_df, second_hop_df, [*keys, "_via"], spread_by=["node"]
    ).select(*keys, "node", "successor", weight.alias("weight"))


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Component roots are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Neither step increases the edge count or builds adjacency lists.
    """
    canonical_edges_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    current_edges_df = materialize(
        canonical_edges_df.where(F.col("high") != F.col("low")).distinct(), "edges"
    )
    while not _is_star_forest(current_edges_df):
        current_edges_df = materialize(
            _small_star(_large_star(current_edges_df)), "edges"
        )
    return current_edges_df.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_skewed(
        edges_df,
        _find_min_neighbours(edges_df).withColumnRenamed("high", "low"),
        ["low"],
        "left",
    )
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    leaf_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_skewed(edges_df, _find_min_neighbours(edges_df), ["high"])
    return joined_df.select(
        leaf_node.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "side", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("side") == "high").alias("leaf")
    )
    return degrees_df.where(F.col("leaf") & (F.col("edges") > 1)).isEmpty()

"""Connected components using the alternating large-star/small-star algorithm.

Each step reconnects nodes to the minimum node in their neighbourhood, without increasing the edge
count, until every component is a star centred on its minimum node (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014). Adjacency lists are never collected. The minimum
neighbour is aggregated and joined back instead, so even a hub with a third of all edges stays
distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from clickrank.functions.reshape import explode_structs, named_struct
from clickrank.llm.corpus import join_lookup
from clickrank.sources.scratch import stored, materialize_result


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable from it.

    `input_edges` has two node columns. Direction, duplicates and edges with a null endpoint are
    ignored. The smallest node of each component has no row of its own in the output.
    """
    src, dst = map(col, input_edges.columns)
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    edges = stored(input_edges.where(src != dst).select(*endpoints).distinct())
    while not _is_star_forest(edges):
        edges = materialize_result(
            input_edges.sparkSession, lambda: _small_star(stored(_large_star(edges)))
        )
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = _with_min_neighbour(edges, "low", "high")
    return edges_with_min.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = _with_min_neighbour(edges, "high", "low")
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        node.alias("high"), col("smallest").alias("low")
    ).distinct()


def _with_min_neighbour(
    edges: DataFrame, endpoint: str, other_endpoint: str
) -> DataFrame:
    """Add the minimum neighbour of `endpoint` as `smallest`, or null if all neighbours are larger."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("smallest")
    )
    return join_lookup(
        edges, stored(min_neighbours), endpoint, spread_by=other_endpoint
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = explode_structs(
        named_struct(node=col(name), is_high=name == "high") for name in ("high", "low")
    )
    not_converged = bool_or("is_high") & (count("*") > 1)
    nodes = (
        edges.select(endpoints).groupBy("node").agg(not_converged.alias("unsettled"))
    )
    return nodes.where("unsettled").count() == 0
